"""Removal of lines that many documents share.

Lines are compared without surrounding white space and without regard to the case of A-Z. A line found
in enough documents stays only in the document with the largest id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.packing import packed, unpacked
from stayflow.llm.staging import staged

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit hash of a line's normal form, or None if that is shorter than min_chars code points."""
    key = line.strip(WHITE_SPACE).lower()  # of bytes: changes A-Z only
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return blake2b(key, digest_size=16).digest()


def repeated_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """(doc_id, keys): the keys of the lines that each document loses."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                own = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                ids.extend([i] * len(own))
                keys.extend(sorted(own))
            halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            columns = [batch.column("doc_id").take(pa.array(ids, pa.int64())), pa.array(halves[:, 0]), pa.array(halves[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "key2"])

    lines = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    lines = staged(lines.mapInArrow(explode, "doc_id long, key long, key2 long"), "line-keys")
    holders = lines.distinct().groupBy("key", "key2").agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
    common = holders.where(F.col("docs") >= min_docs)
    lost = lines.join(common, ["key", "key2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_set(F.struct("key", "key2")).alias("lost"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """The documents without the lines that at least min_docs documents hold, with n_lines and n_dropped.

    The largest doc_id that holds such a line keeps all its copies. The other lines are joined by line
    feeds in their old order. A null or empty text is one empty line and becomes an empty text. Rows that
    repeat a doc_id count as one document. Rows without a doc_id count together as one document that
    comes before all others. An empty table gives an empty result. Other columns are kept; columns named
    n_lines, n_dropped or lost are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped", "lost")
    lost = repeated_lines(docs, min_chars, min_docs).withColumnRenamed("doc_id", "lost_id")
    columns = docs.columns
    joined = docs.join(lost, docs["doc_id"].eqNullSafe(lost["lost_id"]), "left").drop("lost_id")

    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            lost_keys = batch.column("lost").to_pylist()
            for text, lost_here in zip(batch.column("text").cast(pa.binary()).to_pylist(), lost_keys, strict=True):
                lines = (text or b"").split(b"\n")
                kept = lines
                if lost_here:
                    out = {np.array([x["key"], x["key2"]], np.int64).tobytes() for x in lost_here}
                    kept = [line for line in lines if line_key(line, min_chars) not in out]
                texts.append(b"\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            names = [*columns, "n_lines", "n_dropped"]
            yield pa.RecordBatch.from_arrays([new[c] if c in new else batch.column(c) for c in names], names)

    schema = docs.withColumns({"text": F.col("text").cast("string"), "n_lines": F.lit(0).cast("long"), "n_dropped": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(reassemble, schema)


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """The rows of docs with all their columns and such lines taken out of text."""
    own = ("doc_id", "text")
    return unpacked(drop_repeated_lines(packed(docs, own), **options), docs, own)
