"""Mixing sources to target weights.

Every document gets a random key, the same in each run. Within a source, documents are taken in the
order of their keys until the source's budget of words is used up; a budget beyond the source's size
starts over with the first document. The order is cut into ranges of keys whose word counts are summed
first, so that only the one range where a source's budget ends has to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.packing import packed, unpacked
from stayflow.llm.staging import staged

#: Keys have 63 bits; the first 12 give the range.
RANGE_SHIFT = 51


def n_words(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def order_key(docs: DataFrame) -> Column:
    """Random key of a document; repeated rows share it and are taken or left together."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 1)


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Add each source's target to (source, source_size).

    Sources in code-point order, null last, weigh ``weights`` in turn and split ``share`` of all words.
    No target exceeds ``max_epochs`` times its source; what is over goes to the others by weight. This is
    the same as one level for all: a source gets weight * level or its limit. Sources that reach their
    limit first come first in the order of limit / weight. There is one row for each source.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    return (
        sources.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("budget", F.sum("source_size").over(everything) * float(share))
        .withColumn("left", F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(onward))
        .withColumn("open", F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("limit") / F.col("weight")))
        .withColumn("level", F.min_by("level", "open").over(everything))
        .withColumn("target", F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))))
        .select("source", "source_size", "target")
    )


def mixing_plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """For each source of (source, key, size): its size, target, whole epochs, and the last key of the partial epoch."""
    ranges = sized.groupBy("source", F.shiftright("key", RANGE_SHIFT).alias("range")).agg(F.sum("size").alias("words"))
    ranges = staged(ranges, "mixing-ranges")
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.when(F.col("source_size") > 0, F.col("source_size"))), F.lit(0)).cast("int")
    sources = sources.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    sources = staged(sources, "mixing-sources")

    up_to = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    ends = ranges.withColumn("before", up_to - F.col("words")).alias("r").join(sources.alias("s"), same_source(ranges, sources))
    ends = ends.where("rest > before AND rest <= before + words").select("s.source", "range", "before", "rest")

    last = sized.withColumn("range", F.shiftright("key", RANGE_SHIFT)).alias("d")
    last = last.join(ends.alias("e"), F.expr("d.source <=> e.source AND d.range = e.range"))
    last = last.groupBy("d.source", "key", "before", "rest").agg(F.sum("size").alias("words"))
    middle = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key")) - F.col("words") / 2
    last = last.withColumn("middle", middle).groupBy("source").agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("key"))).alias("cut"))
    # With no document of its last range taken, a source's partial epoch ends where that range begins.
    begin = F.shiftleft(F.col("range"), RANGE_SHIFT) - 1
    cuts = ends.alias("e").join(last.alias("l"), F.expr("e.source <=> l.source"), "left").select("e.source", F.coalesce("cut", begin).alias("cut"))
    plan = sources.alias("s").join(cuts.alias("c"), F.expr("s.source <=> c.source"), "left")
    return staged(plan.select("s.*", F.coalesce("cut", F.lit(-1)).alias("cut")), "mixing-plan")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2) -> DataFrame:
    """All documents with size, source_size, target and copies: how often the mix takes each.

    Whole documents are taken; the one where a budget ends is taken if at least half of it fits. A null
    text has no words; documents without a source form a source of their own; an empty table gives an
    empty result. Columns of docs with the names of the new columns are replaced, others are kept.
    """
    sized = staged(docs.select("source", order_key(docs).alias("key"), n_words(docs["text"]).alias("size")), "mixing-sizes")
    plan = mixing_plan(sized, weights, share, max_epochs).withColumnRenamed("source", "mix_source")
    new = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*new, *(c for c in plan.columns if c != "source"))
    copies = F.col("epochs") + (order_key(docs) <= F.col("cut")).cast("int")
    mixed = docs.join(plan, docs["source"].eqNullSafe(plan["mix_source"]), "left")
    return mixed.select(*(docs[c] for c in docs.columns), n_words(docs["text"]).alias("size"), "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of docs with all their columns, each as often as it is taken."""
    own = ("doc_id", "source", "text")
    mixed = mix_sources(packed(docs, own), **options)
    return unpacked(mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs, own)
