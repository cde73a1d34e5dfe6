from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from stayflow.functions.amounts import parse_amount


def brute_force(raw):
    """Direct statement of the rule: keep digits, separators and sign; last separator is the point."""
    if raw is None:
        return None
    kept = "".join(c for c in raw if c.isdigit() and c.isascii() or c in ".,-")
    seps = [i for i, c in enumerate(kept) if c in ".,"]
    if seps:
        last = seps[-1]
        kept = kept[:last].replace(".", "").replace(",", "") + "." + kept[last + 1 :]
    try:
        return Decimal(kept).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except Exception:
        return None


CASES = [
    "186.52", "93,00", "1 234,56", "1,234.50", "1.234,50", "1,234", "-20,43", "-€ 6.50",
    "€ 1,234.56", "12.", ",5", "", "abc", "1.2.3", None, "7", "2 048,49",
]


def test_parse_amount_matches_rule(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "raw string")
    got = {r.raw: r.v for r in df.select("raw", parse_amount(F.col("raw")).alias("v")).collect()}
    for raw in CASES:
        assert got[raw] == brute_force(raw), raw
