"""Columns that an operator only passes on, kept out of the way of the names that it uses."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, own: Collection[str]) -> DataFrame:
    """The columns named in own, and all others in one column ``passed_on``."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in own]
    return df.select(*own, (F.struct(*others) if others else F.lit(None)).alias("passed_on"))


def unpacked(df: DataFrame, original: DataFrame, own: Collection[str]) -> DataFrame:
    """The columns of the original table in their order, from a table that began as ``packed``."""
    return df.select(*(F.col(c) if c in own else F.col("passed_on").getField(c).alias(c) for c in original.columns))
