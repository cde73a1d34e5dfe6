"""Join patterns Spark does not plan efficiently on its own.

``interval_join`` turns an overlap (range) condition into an equi-join on
time buckets; ``substring_join`` turns "text contains pattern" into an
equi-join on fixed-length grams. Both keep the results exact: the original
condition is applied as a residual and each pair is emitted once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS


#: Spans over this many buckets go into wide ones, each as long as WIDE buckets.
LONG, WIDE = 26, 1024


def _bucket(ts: Column, width: Column | int) -> Column:
    return F.floor(F.unix_seconds(ts) / width)


def _with_buckets(df: DataFrame, start: str, end: str, width: int, suffix: str) -> DataFrame:
    """Copy each row into the buckets that its span touches.

    A long span goes into wide buckets only, a short one into narrow ones and the one or two wide ones around it.
    """
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    touched = lambda wide: F.transform(
        F.sequence(_bucket(lo, width * WIDE**wide), _bucket(hi, width * WIDE**wide)), lambda b: F.struct(F.lit(wide).alias("_wide"), b.alias("_bucket"))
    )
    is_long = F.unix_seconds(hi) - F.unix_seconds(lo) > LONG * width
    return df.where(F.col(start).isNotNull() & F.col(end).isNotNull()).select(
        "*",
        lo.alias(f"_lo_{suffix}"),
        is_long.cast("int").alias(f"_long_{suffix}"),
        F.inline(F.when(is_long, touched(1)).otherwise(F.concat(touched(0), touched(1)))),
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    condition: Column,
    bucket_seconds: int = WEEK_SECONDS,
) -> DataFrame:
    """Pairs of rows, equal on ``on``, whose time spans meet and satisfy ``condition``.

    Two short spans meet in narrow buckets, pairs with a long one in wide
    buckets, so that a span of many years takes few rows. A pair is kept
    only in the bucket holding the later of the two span starts, so it is
    emitted exactly once. Any overlap predicate (open or closed ends) implies
    that the spans intersect, so no match is lost. Column names other than
    ``on`` must differ between the sides.
    """
    lhs = _with_buckets(left, *left_span, bucket_seconds, "l")
    rhs = _with_buckets(right, *right_span, bucket_seconds, "r")
    width = F.when(F.col("_wide") == 1, bucket_seconds * WIDE).otherwise(bucket_seconds)
    canonical = (F.col("_wide") == F.greatest("_long_l", "_long_r")) & (F.col("_bucket") == _bucket(F.greatest("_lo_l", "_lo_r"), width))
    return lhs.join(rhs, [*on, "_wide", "_bucket"]).where(canonical & condition).drop("_wide", "_bucket", "_lo_l", "_lo_r", "_long_l", "_long_r")


def substring_join(
    texts: DataFrame,
    text_col: str,
    patterns: DataFrame,
    pattern_col: str,
    on: Sequence[str],
    anchor: int = 8,
) -> DataFrame:
    """Rows of ``texts`` and ``patterns``, equal on ``on``, where the text contains the pattern.

    Patterns of at least ``anchor`` characters join on their first ``anchor``
    characters against every ``anchor``-gram of the text, then the full
    pattern is checked at that position. Shorter patterns join on equality
    with the text's grams of their own length; only lengths that occur among
    the patterns are generated. Empty and null patterns match nothing. Each
    (text row, pattern row) pair is returned once.
    """
    text_len = F.length(F.col(text_col))
    pat_len = F.length(F.col(pattern_col))
    pats = patterns.where(F.col(pattern_col).isNotNull() & (pat_len > 0))

    long_pats = pats.where(pat_len >= anchor).withColumn(
        "_gram", F.substring(F.col(pattern_col), 1, anchor)
    )
    long_texts = texts.where(text_len >= anchor).select(
        "*", F.explode(F.sequence(F.lit(1), text_len - anchor + 1)).alias("_pos")
    ).withColumn("_gram", F.expr(f"substring({text_col}, _pos, {anchor})"))
    long_pairs = long_texts.join(long_pats, [*on, "_gram"]).where(
        F.expr(f"substring({text_col}, _pos, length({pattern_col})) = {pattern_col}")
    )

    short_pats = pats.where(pat_len < anchor)
    # At most anchor - 1 distinct lengths: a proven bound for broadcasting.
    lengths = short_pats.select(pat_len.alias("_len")).distinct()
    short_texts = (
        texts.select("*", F.explode(F.sequence(F.lit(1), F.lit(anchor - 1))).alias("_len"))
        .join(F.broadcast(lengths), "_len", "left_semi")
        .where(F.col("_len") <= text_len)
        .select("*", F.explode(F.sequence(F.lit(1), text_len - F.col("_len") + 1)).alias("_pos"))
        .withColumn("_gram", F.expr(f"substring({text_col}, _pos, _len)"))
    )
    short_pairs = short_texts.join(
        short_pats.withColumn("_gram", F.col(pattern_col)), [*on, "_gram"]
    )

    columns = [c for c in long_pairs.columns if c not in ("_gram", "_pos", "_len")]
    pairs = long_pairs.select(*columns).unionByName(short_pairs.select(*columns))
    return pairs.dropDuplicates()
