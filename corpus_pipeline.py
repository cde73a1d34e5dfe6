"""From raw documents to a mixed, tokenised training corpus.

Toxic documents go, lines that many documents share go, one document of each group of near copies stays,
sources are mixed to their weights, and the result is encoded. Each stage's result is written before the
next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import byte_bpe, jaccard_join, line_dedup, mixing, toxicity
from stayflow.llm.queries import documents
from stayflow.llm.staging import staged, use_small_batches
from stayflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts; it learns from the labels beside the documents."""
    use_small_batches(spark)
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that others share, with n_chars of the remaining text."""
    use_small_batches(spark)
    return line_dedup.without_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    use_small_batches(spark)
    return jaccard_join.keep_one_of_each_group(docs).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    use_small_batches(spark)
    return mixing.mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and a digest of the text that they decode to."""
    use_small_batches(spark)
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(docs, ranks)
    decoded = byte_bpe.decode(spark, F.col("ids"), ranks)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", F.sha2(decoded, 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("source mix", mix),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
