"""Byte-level BPE encoding and decoding with the ranks of a public tokenizer.

A split pattern cuts a text into pre-tokens and each is encoded by itself. Long documents are cut into
overlapping chunks that are pre-tokenised in parallel. Each chunk starts at an arbitrary place, so its
first boundaries may be wrong; but how the pattern goes on from a boundary depends only on what follows,
so from the first boundary that a chunk has in common with the one before, both agree. The pieces between
such places are encoded in parallel and their ids put together in order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.llm.staging import staged

#: Split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after a pre-token that can change where it ends.
LOOKAHEAD = 3
DOCUMENT = ["doc_id", "hash", "hash2", "copies"]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file of a tokenizer, by default in the folder named by TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def boundaries(text: str, start: int, end: int, is_last: bool) -> list[int]:
    """Where pre-tokens end when the pattern starts at ``start``, as far as text beyond ``end`` can't change it."""
    ends = (m.end() for m in regex.compile(SPLIT_PATTERN).finditer(text, start, end))
    return [start, *(e for e in ends if is_last or e + LOOKAHEAD <= end)]


def _encode_texts(spark: SparkSession, rows: DataFrame, ranks: bytes) -> DataFrame:
    """Replace text by ids: little-endian unsigned 32-bit integers."""
    shared = spark.sparkContext.broadcast(ranks)  # under 1 MB

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            ids = [encoding.encode_to_numpy(text or "", disallowed_special=()).astype("<u4").tobytes() for text in batch.column("text").to_pylist()]
            columns = [pa.array(ids, pa.binary()) if c == "text" else batch.column(c) for c in batch.schema.names]
            yield pa.RecordBatch.from_arrays(columns, ["ids" if c == "text" else c for c in batch.schema.names])

    fields = ", ".join("ids binary" if name == "text" else f"{name} {kind}" for name, kind in rows.dtypes)
    return rows.mapInArrow(encode, fields)


def _encode_long(spark: SparkSession, docs: DataFrame, ranks: bytes, chunk: int, overlap: int) -> DataFrame:
    """Encode documents of more than ``chunk`` characters, chunk by chunk."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                starts = range(0, len(row.text), chunk)
                yield pd.DataFrame({c: getattr(row, c) for c in DOCUMENT} | {"start": list(starts), "last": [s + chunk >= len(row.text) for s in starts], "text": [row.text[s : s + chunk + overlap] for s in starts]})

    def pre_tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep the boundaries of the parts that two chunks share."""
        for batch in batches:
            found = [(boundaries(t, 0, len(t), last), last) for t, last in zip(batch["text"], batch["last"], strict=True)]
            batch["head"] = [[e for e in ends if e < overlap] for ends, _ in found]
            batch["tail"] = [[] if last else [e - chunk for e in ends if e >= chunk] for ends, last in found]
            yield batch.drop(columns="text")

    def stitch(chunks: pd.DataFrame) -> pd.DataFrame:
        """Each chunk's piece, from the first boundary shared with the chunk before to the next chunk's."""
        chunks = chunks.sort_values("start")
        meets = [0] + [min({*tail} & {*head}, default=-1) for tail, head in zip(chunks["tail"][:-1], chunks["head"][1:], strict=True)]
        chunks["begin"], chunks["until"] = meets, [chunk + m for m in meets[1:]] + [2**31 - 1]
        chunks["whole"] = min(meets) < 0
        return chunks[[*DOCUMENT, "start", "begin", "until", "whole"]]

    def join_ids(pieces: pd.DataFrame) -> pd.DataFrame:
        return pieces.iloc[:1][DOCUMENT].assign(ids=b"".join(pieces.sort_values("start")["ids"]))

    def join_text(chunks: pd.DataFrame) -> pd.DataFrame:
        return chunks.iloc[:1][DOCUMENT].assign(start=0, text="".join(t[:chunk] for t in chunks.sort_values("start")["text"]))

    key = "doc_id long, hash long, hash2 long, copies long"
    distinct = docs.groupBy("doc_id", "text").agg(F.count(F.lit(1)).alias("copies"))  # repeated rows are encoded once
    distinct = distinct.select("doc_id", F.xxhash64("text").alias("hash"), F.xxhash64(F.lit(1), "text").alias("hash2"), "copies", "text")
    chunks = staged(distinct.mapInPandas(cut, f"{key}, start long, last boolean, text string"), "bpe-chunks")
    spread = chunks.repartition("hash", "start")
    shared = spread.mapInPandas(pre_tokenise, f"{key}, start long, last boolean, head array<int>, tail array<int>")
    pieces = staged(shared.groupBy(*DOCUMENT).applyInPandas(stitch, f"{key}, start long, begin int, until int, whole boolean"), "bpe-pieces")

    same = F.expr("c.doc_id <=> p.doc_id AND c.hash = p.hash AND c.hash2 = p.hash2 AND c.start = p.start")
    cut_text = F.expr("substring(text, begin + 1, until - begin)")
    found = chunks.alias("c").join(pieces.alias("p"), same).select(*(f"c.{c}" for c in DOCUMENT), "c.start", "text", "begin", "until", "whole")
    ready = found.where("NOT whole").select(*DOCUMENT, "start", cut_text.alias("text"))
    # Documents where two chunks share no boundary, such as one endless word, are encoded in one go.
    whole = found.where("whole").groupBy(*DOCUMENT).applyInPandas(join_text, f"{key}, start long, text string")
    ids = _encode_texts(spark, ready.union(whole), ranks).groupBy(*DOCUMENT).applyInPandas(join_ids, f"{key}, ids binary")
    return ids.withColumn("copy", F.explode(F.expr("array_repeat(0, int(copies))"))).select("doc_id", "ids")


def encode(docs: DataFrame, ranks: bytes, chunk: int = 32_768, overlap: int = 1_024) -> DataFrame:
    """(doc_id, ids) for each row of docs; ids as little-endian unsigned 32-bit integers.

    The ids are those of encoding each whole text at once, without special tokens. A null text is read as
    empty and gets no ids. Repeated rows are all returned, an empty table gives an empty result, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    short = _encode_texts(spark, rows.where(F.length("text") <= chunk), ranks)
    return short.union(_encode_long(spark, rows.where(F.length("text") > chunk), ranks, chunk, overlap))


def decode(spark: SparkSession, ids: Column, ranks: bytes) -> Column:
    """The bytes that a column of ids stands for."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def to_bytes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import numpy as np

        table = _token_bytes(shared.value)
        for batch in batches:
            yield batch.map(lambda x: b"".join(map(table.__getitem__, np.frombuffer(x, "<u4").tolist())))

    return to_bytes(ids)
