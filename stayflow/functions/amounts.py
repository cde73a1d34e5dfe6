"""Money parsing shared by the confirmation-mail extractors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(12,2)"


def parse_amount(raw: Column) -> Column:
    """Parse an amount written in either the French or the English format.

    Everything but digits, dots, commas and the minus sign is dropped (this
    removes U+202F thousands separators, spaces and the euro sign). The last
    dot or comma is the decimal point and earlier ones are removed. The value
    is rounded to cents; a missing or unreadable amount is null.
    """
    kept = F.regexp_replace(raw, r"[^0-9.,\-]", "")
    single_point = F.regexp_replace(kept, r"[.,](?=.*[.,])", "")
    return F.translate(single_point, ",", ".").try_cast("decimal(30,6)").try_cast(MONEY)


def amount_or_zero(raw: Column) -> Column:
    """Parsed amount, with a missing one reading as 0."""
    return F.coalesce(parse_amount(raw), F.lit(0).cast(MONEY))


def count_or_zero(raw: Column) -> Column:
    """Parsed small count, with a missing one reading as 0."""
    return F.coalesce(raw.try_cast("int"), F.lit(0))
