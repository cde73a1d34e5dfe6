"""String helpers: Unicode-aware trimming, text after a phrase, blanks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit_str(value: str) -> Column:
    return F.lit(value)


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` keeps CR, LF, U+00A0)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def blank_to_null(col: Column) -> Column:
    """Empty strings become null."""
    return F.nullif(col, F.lit(""))


def after_phrase(text: Column, phrase: str) -> Column:
    """What follows the first match of a pattern, in any case; null without one."""
    return F.get(F.split(text, rf"(?iU){phrase}", 2), F.lit(1))


def normalise_line_ends(text: Column) -> Column:
    """CRLF, lone CR and LF all become LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def na_to_null(col: Column) -> Column:
    """Text cells holding ``N/A`` or '' become null."""
    return F.when(col.isin("N/A", ""), F.lit(None).cast("string")).otherwise(col)
