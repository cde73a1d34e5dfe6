"""Corpus jobs over a folder of tables; each returns one row for each document unless it says otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm import byte_bpe, fingerprints, jaccard_join, lexical_search, licenses, line_dedup, metric_search, mixing, secret_scan, toxicity, url_rules
from stayflow.llm import token_counts as token_counting
from stayflow.llm.staging import use_small_batches
from stayflow.sources.tables import table_path


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.parquet(table_path(tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document by a mix of all sources, with its source's target."""
    docs = documents(spark, tables_dir)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", taken)


def repeated_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines, number dropped as repeated elsewhere, and a digest of the kept text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens, digest of the ids, and digest of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    encoded = byte_bpe.encode(documents(spark, tables_dir), ranks)
    decoded = byte_bpe.decode(spark, F.col("ids"), ranks)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of each document under a unigram vocabulary, and the score of the segmentation."""
    docs = documents(spark, tables_dir)
    return token_counting.count_tokens(docs, token_counting.fit_pieces(docs, token_counting.read_model()))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of known secret forms, a digest of their spans, and all spans found."""
    found = secret_scan.find_secrets(documents(spark, tables_dir))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", kinds[x["kind"]], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda x: x["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    digest = F.sha2(listed(F.col("known")), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; labels of held-out documents are not learned from."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    model = toxicity.ToxicityModel(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return model.score(docs).select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of licence names and labels of licence notices in each document."""
    return licenses.find_licenses(documents(spark, tables_dir))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, and how alike they are."""
    return fingerprints.fingerprint_edits(documents(spark, tables_dir))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return metric_search.top_inner_products(rows, F.col("vec_id") % 50 == 0)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's set of five-word runs, and the group of near copies it belongs to."""
    return jaccard_join.group_similar(documents(spark, tables_dir))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find passages that leaked into the corpus."""
    return lexical_search.best_documents(documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))


#: Which hosts and paths may be crawled: host, path, verdict.
CRAWL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def crawl_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), rules)
