"""Document fingerprints from closed syncmers, with Spark's own functions only.

Of all runs of three words, those are anchors whose word with the smallest hash stands at an edge of the
run. Whether a run is an anchor depends on its own words alone, so a passage has the same anchors in every
document, and their places tell where it stands. Texts are compared by all their anchors; a fingerprint is a
short digest of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scripts without spaces; each of their letters counts as a word.
UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[^\x20\x09-\x0D{UNSPACED}]+"
#: Hashes in the digest.
DIGEST = 64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once for each row."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column) -> Column:
    """All anchors of a text in order: their hashes, and the numbers of their first words, from 0."""

    def chosen(words: Column) -> Column:
        def anchor(first: Column, at: Column) -> Column:
            middle, last = F.get(words, at + 1), F.get(words, at + 2)
            is_anchor = last.isNotNull() & ~((middle < first) & (middle < last))
            return F.when(is_anchor, F.struct(F.xxhash64(first, middle, last).alias("hash"), at.alias("at")))

        return F.array_compact(F.transform(words, anchor))

    return _let(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word)), chosen)


def document_anchors(docs: DataFrame) -> DataFrame:
    """(doc_id, anchors) with all anchors of each whole text, to find shared passages and their places.

    Null and empty texts, and those of fewer than three words, have none.
    """
    return docs.select("doc_id", anchors(F.coalesce("text", F.lit(""))).alias("anchors"))


def anchor_set(text: Column) -> Column:
    """The distinct anchor hashes of a text; one without anchors has its own hash instead."""
    found = lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.xxhash64(text)))
    return _let(F.array_distinct(anchors(text)["hash"]), found)


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors that two texts have in common, from 0 to 1."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def fingerprint(found: Column) -> Column:
    """Digest of a set of anchors: the smallest hashes, a fair sample of all."""
    return F.lower(F.array_join(F.transform(F.slice(F.sort_array(found), 1, DIGEST), F.hex), ""))


def id_ranges(docs: DataFrame, ranges: int) -> list[int]:
    """Smallest doc_ids of about as many ranges of similar size; all are ids of docs."""
    shares = F.array(*(F.lit(i / ranges) for i in range(ranges)))
    row = docs.agg(F.min("doc_id").alias("least"), F.percentile_approx("doc_id", shares, 10 * ranges).alias("at")).first()
    return sorted({row.least, *row.at}) if row.least is not None else []


def range_of(doc_id: Column, starts: list[int]) -> Column:
    """Number of the range that holds an id, found in two steps as in a book's index."""
    step = max(1, round(len(starts) ** 0.5))
    chapters = [starts[i : i + step] for i in range(0, len(starts), step)]
    passed = lambda ids: F.size(F.filter(ids, lambda start: start <= doc_id))
    chapter = F.greatest(passed(F.lit([c[0] for c in chapters])), F.lit(1))
    within = F.element_at(F.array(*(F.lit(c) for c in chapters)), chapter)
    return ((chapter - 1) * step + F.greatest(passed(within), F.lit(1)) - 1).cast("int")


def with_next_text(docs: DataFrame) -> DataFrame:
    """(range, doc_id, text, is_copy, next_text) with the text of the next doc_id; the last is followed by the first.

    Neighbours meet in ranges of ids. The first document of each range is copied to the range before
    (is_copy), where it follows the last one. Of rows that repeat a doc_id, each follows the one before.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    starts = id_ranges(rows, 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    if not starts:  # no document has an id: all stand in one range
        starts = [0]
    here = F.coalesce(range_of(F.col("doc_id"), starts), F.lit(0))
    before = F.when(F.col("range") == 0, len(starts) - 1).otherwise(F.col("range") - 1)
    rows = rows.withColumn("range", here)
    is_start = F.coalesce(F.array_contains(F.lit(starts), F.col("doc_id")), F.lit(False))
    places = F.when(is_start, F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("is_copy")), F.struct(before.alias("range"), F.lit(True).alias("is_copy"))))
    places = places.otherwise(F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("is_copy"))))
    rows = rows.select("doc_id", "text", F.inline(places))
    return rows.withColumn("next_text", F.lead("text").over(in_order()))


def in_order():
    return Window.partitionBy("range").orderBy("is_copy", F.col("doc_id").asc_nulls_first(), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited text, whose last half is the start of the next document.

    A null text is read as empty. A document without an id comes before all others, and none follows the
    last with it. Repeated rows are all returned, an empty table gives an empty result, and other columns
    are ignored.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left(F.coalesce("next_text", F.lit("")), half))
    rows = with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    rows = rows.select("range", "is_copy", "doc_id", "text", "n_chars", F.when(~F.col("is_copy"), edited).alias("edited"), anchor_set(F.col("text")).alias("own"))
    rows = rows.withColumn("next", F.lead("own").over(in_order())).where("NOT is_copy")
    rows = rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "own", "next", anchor_set(F.col("edited")).alias("changed"))
    return rows.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        F.coalesce(likeness(F.col("own"), F.col("next")), F.lit(0.0)).alias("near_next"),
    )
