"""Columns that are costly to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, *names: str) -> DataFrame:
    """The same rows, with the named columns computed once for each.

    Spark moves a filter below the columns that it reads and repeats their expressions in it. It can't
    move one below a generator, so the columns pass through a generator of one row.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.inline(F.array(F.struct(*names))))
