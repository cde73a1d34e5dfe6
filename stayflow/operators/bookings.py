"""Stored-booking operators: typing, year filter, current rows, lookups and archiving."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.functions.dates import iso_date_prefix
from stayflow.functions.text import na_to_null

REQUIRED_COLUMNS = ("number_of_nights", "host_payout", "guest_payout")

TEXT_COLUMNS = (
    "name", "confirmation_code", "arrival_day_of_week", "departure_day_of_week",
    "country", "city", "host_service_tax",
)
DATE_COLUMNS = ("mail_date", "arrival_date", "departure_date")
COUNT_COLUMNS = ("number_of_adults", "number_of_children", "number_of_nights", "rating")
MONEY_COLUMNS = (
    "price_by_night", "total_nights_cost", "cleaning_fee", "guest_service_fee",
    "host_service_fee", "tourist_tax", "guest_payout", "host_payout",
)

COERCED_COLUMNS = [
    "page_id", "listing_id", "created_time", "name", "confirmation_code", "mail_date",
    "arrival_date", "departure_date", "arrival_day_of_week", "departure_day_of_week",
    "number_of_adults", "number_of_children", "number_of_nights", "country", "city",
    "price_by_night", "total_nights_cost", "cleaning_fee", "guest_service_fee",
    "host_service_fee", "host_service_tax", "tourist_tax", "guest_payout", "host_payout",
    "rating", "insert_date",
]


def check_required_columns(df: DataFrame, required=REQUIRED_COLUMNS) -> None:
    """Fail early when a column the summaries need is absent from the input schema."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def whole_number(col: Column) -> Column:
    """An int when the double is whole, else null."""
    return F.when(col == F.floor(col), col.try_cast("int"))


def booking_coerce(flattened: DataFrame) -> DataFrame:
    """Type the flattened live booking pages; unreadable values become null."""
    check_required_columns(flattened)
    live = flattened.where(~F.col("archived"))
    typed = {}
    for c in TEXT_COLUMNS:
        typed[c] = na_to_null(F.col(c))
    for c in DATE_COLUMNS:
        typed[c] = iso_date_prefix(F.col(c))
    for c in COUNT_COLUMNS:
        typed[c] = whole_number(F.col(c))
    for c in MONEY_COLUMNS:
        typed[c] = F.col(c).cast("double")
    insert = F.col("insert_date")
    typed["insert_date"] = F.when(insert.rlike(r"^\d{4}-\d{2}-\d{2}"), insert.try_cast("timestamp"))
    return live.withColumns(typed).select(*COERCED_COLUMNS)


def latest_per_code(coerced: DataFrame, code_col: str = "confirmation_code") -> DataFrame:
    """One row per code: latest ``created_time``, then greatest ``page_id``.

    Rows without a code each stand alone. ``max_by`` aggregates partially on
    the map side, so a code repeated on many pages never gathers its rows in
    one task.
    """
    columns = coerced.columns
    key = F.coalesce(F.col(code_col), F.concat(F.lit("\u0000page:"), F.col("page_id")))
    latest = coerced.groupBy(key.alias("_key")).agg(
        F.max_by(F.struct(*columns), F.struct("created_time", "page_id")).alias("_row")
    )
    return latest.select("_row.*")


def bookings_in_year(coerced: DataFrame, year: int | None) -> DataFrame:
    """Rows arriving in ``year``; every row when ``year`` is None or no row has an arrival date."""
    if year is None:
        return coerced
    arrival = F.col("arrival_date")
    any_arrival = coerced.where(arrival.isNotNull()).select(F.lit(1).alias("one")).exists()
    in_year = (arrival >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        arrival <= F.make_date(F.lit(year), F.lit(12), F.lit(31))
    )
    return coerced.where(in_year | ~any_arrival)


def bookings_by_code(flattened: DataFrame, codes: DataFrame) -> DataFrame:
    """Live pages whose flattened code equals one of ``codes`` exactly."""
    wanted = codes.select("confirmation_code").where(F.col("confirmation_code").isNotNull()).distinct()
    return (
        flattened.where(~F.col("archived"))
        .join(wanted, "confirmation_code", "left_semi")
        .select("page_id", "confirmation_code", "listing_id", "created_time")
    )


def _archivable(codes: DataFrame) -> DataFrame:
    code = F.col("confirmation_code")
    return codes.select("confirmation_code").where(code.isNotNull() & ~code.isin("", "N/A")).distinct()


def bookings_archive_counts(flattened: DataFrame, codes: DataFrame) -> DataFrame:
    """Per requested distinct code, the number of live pages with exactly that code.

    Blank and ``N/A`` codes archive nothing and report 0.
    """
    requested = codes.select("confirmation_code").distinct()
    hits = (
        flattened.where(~F.col("archived"))
        .join(_archivable(codes), "confirmation_code", "left_semi")
        .groupBy("confirmation_code")
        .agg(F.count("*").alias("archived_count"))
    )
    return requested.join(hits, "confirmation_code", "left").select(
        "confirmation_code", F.coalesce("archived_count", F.lit(0)).cast("bigint").alias("archived_count")
    )


def bookings_archive_table(pages: DataFrame, flattened: DataFrame, codes: DataFrame) -> DataFrame:
    """The raw page table with ``archived`` set on every live page carrying a requested code."""
    hit_ids = (
        flattened.where(~F.col("archived"))
        .join(_archivable(codes), "confirmation_code", "left_semi")
        .select(F.col("page_id").alias("id"), F.lit(True).alias("_hit"))
    )
    return (
        pages.join(hit_ids, "id", "left")
        .withColumn("archived", F.col("archived") | F.coalesce("_hit", F.lit(False)))
        .drop("_hit")
    )


def bookings_current(coerced: DataFrame, assignments: DataFrame | None = None) -> DataFrame:
    """One live page per code (latest), with rating assignments merged in.

    ``assignments`` holds (page_id, rating, review_seq); the assignment with
    the highest ``review_seq`` wins, so applying the same ones twice changes
    nothing.
    """
    latest = latest_per_code(coerced.where(F.col("confirmation_code").isNotNull()))
    if assignments is not None:
        best = assignments.groupBy("page_id").agg(F.max_by("rating", "review_seq").alias("_assigned"))
        latest = latest.join(best, "page_id", "left").withColumn(
            "rating", F.coalesce("_assigned", "rating")
        )
    return latest.select(
        "confirmation_code", "page_id", "listing_id", "name", "arrival_date", "departure_date",
        "number_of_nights", "host_payout", "rating",
    )
