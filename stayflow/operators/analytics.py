"""Dashboard and reporting summaries over stored bookings.

Every summary aggregates with partial (map-side) aggregation before its
shuffle. Box-plot statistics first reduce rows to (group, value, frequency),
so quartiles, whiskers and outliers are computed on distinct values only and
a month holding most bookings never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.unicode import guest_key
from stayflow.operators.bookings import latest_per_code


def arrival_years(coerced: DataFrame) -> DataFrame:
    """Distinct non-null arrival years, ascending."""
    return (
        coerced.where(F.col("arrival_date").isNotNull())
        .select(F.year("arrival_date").alias("year"))
        .distinct()
        .orderBy("year")
    )


def payout_by_nights(in_year: DataFrame) -> DataFrame:
    """Mean host and guest payout per stay length; an empty mean is 0."""
    return (
        in_year.where(F.col("number_of_nights").isNotNull())
        .groupBy("number_of_nights")
        .agg(
            F.coalesce(F.avg("host_payout"), F.lit(0.0)).alias("avg_host_payout"),
            F.coalesce(F.avg("guest_payout"), F.lit(0.0)).alias("avg_guest_payout"),
        )
    )


def payout_by_nights_long(by_nights: DataFrame) -> DataFrame:
    """Two rows per stay length, typed ``Host Payout`` and ``Guest Payout``."""
    return by_nights.select(
        "number_of_nights",
        F.col("avg_host_payout").alias("Host Payout"),
        F.col("avg_guest_payout").alias("Guest Payout"),
    ).unpivot("number_of_nights", ["Host Payout", "Guest Payout"], "payout_type", "avg_payout")


def box_stats(rows: DataFrame, key: Column, key_name: str, value: Column) -> DataFrame:
    """Box-plot statistics of ``value`` per ``key``.

    Quartiles interpolate linearly between order statistics at position
    1 + (n - 1)p; whiskers are the furthest values within 1.5 IQR of the box;
    outliers are the values beyond them. Repeated values all count.
    """
    freq = (
        rows.where(value.isNotNull())
        .select(key.alias(key_name), value.cast("double").alias("v"))
        .groupBy(key_name, "v")
        .agg(F.count("*").alias("f"))
    )
    stats = freq.groupBy(key_name).agg(
        F.sum("f").alias("n"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile(F.col("v"), [0.25, 0.5, 0.75], F.col("f")).alias("q"),
    ).select(
        key_name, "n", "min", "max",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    v = F.col("v")
    return (
        freq.join(stats, key_name)
        .groupBy(key_name, "n", "min", "q1", "median", "q3", "max")
        .agg(
            F.min(F.when(v >= low_fence, v)).alias("lower_whisker"),
            F.max(F.when(v <= high_fence, v)).alias("upper_whisker"),
            F.coalesce(F.sum(F.when((v < low_fence) | (v > high_fence), F.col("f"))), F.lit(0))
            .cast("bigint")
            .alias("n_outliers"),
        )
        .select(
            key_name, F.col("n").cast("bigint").alias("n"), "min", "q1", "median", "q3", "max",
            "lower_whisker", "upper_whisker", "n_outliers",
        )
    )


def price_by_month(in_year: DataFrame) -> DataFrame:
    """Nightly-price distribution per arrival month ``yyyy-MM``."""
    rows = in_year.where(F.col("arrival_date").isNotNull())
    return box_stats(rows, F.date_format("arrival_date", "yyyy-MM"), "month", F.col("price_by_night"))


def nights_by_month(in_year: DataFrame) -> DataFrame:
    """Stay-length distribution per English arrival month name."""
    rows = in_year.where(F.col("arrival_date").isNotNull())
    return box_stats(rows, F.date_format("arrival_date", "MMMM"), "month_name", F.col("number_of_nights"))


def price_by_month_approx(coerced: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of nightly price per arrival month, all years.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the number of bookings; its rank error is at most n / accuracy.
    """
    rows = coerced.where(F.col("price_by_night").isNotNull() & F.col("arrival_date").isNotNull())
    return (
        rows.groupBy(F.date_format("arrival_date", "yyyy-MM").alias("month"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("price_by_night", [0.5, 0.9], accuracy).alias("p"),
        )
        .select("month", "n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))
    )


def _sum_or_zero(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0))


def guest_origins(coerced: DataFrame) -> DataFrame:
    """Bookings, guests, nights and host payout per guest country and city."""
    latest = latest_per_code(coerced)
    return latest.groupBy("country", "city").agg(
        F.count("*").alias("bookings"),
        _sum_or_zero(F.coalesce("number_of_adults", F.lit(0)) + F.coalesce("number_of_children", F.lit(0)))
        .cast("bigint")
        .alias("guests"),
        _sum_or_zero(F.coalesce("number_of_nights", F.lit(0))).cast("bigint").alias("nights"),
        F.coalesce(F.sum("host_payout"), F.lit(0.0)).alias("host_payout"),
    )


def guest_origins_approx(coerced: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bookings and approximate distinct guests per country (HyperLogLog++ sketch)."""
    named = coerced.where(F.col("name").isNotNull()).withColumn("_guest", guest_key(F.col("name")))
    return named.groupBy("country").agg(
        F.count("*").alias("bookings"),
        F.approx_count_distinct("_guest", rsd).alias("approx_guests"),
    )


def booking_seasons(coerced: DataFrame) -> DataFrame:
    """Bookings, nights and mean nightly price per calendar month of arrival, all years."""
    latest = latest_per_code(coerced.where(F.col("arrival_date").isNotNull()))
    return latest.groupBy(F.month("arrival_date").alias("arrival_month")).agg(
        F.count("*").alias("bookings"),
        _sum_or_zero(F.coalesce("number_of_nights", F.lit(0))).cast("bigint").alias("nights"),
        F.avg("price_by_night").alias("avg_price"),
    )


def repeat_guests(coerced: DataFrame) -> DataFrame:
    """Visit number, previous departure and repeat flag per guest and listing."""
    rows = coerced.where(F.col("name").isNotNull() & F.col("arrival_date").isNotNull())
    latest = latest_per_code(rows).withColumn("guest_key", guest_key(F.col("name")))
    visits = Window.partitionBy("listing_id", "guest_key").orderBy("arrival_date", "confirmation_code")
    visit_number = F.row_number().over(visits)
    return latest.select(
        "listing_id",
        "guest_key",
        "confirmation_code",
        "arrival_date",
        visit_number.alias("visit_number"),
        F.lag("departure_date").over(visits).alias("previous_departure"),
        (visit_number > 1).alias("is_repeat"),
    )


def listing_performance(current: DataFrame, repeats: DataFrame) -> DataFrame:
    """Per listing: bookings, nights, host payout, ratings and returning-guest stays."""
    per_listing = current.groupBy("listing_id").agg(
        F.count("*").alias("bookings"),
        _sum_or_zero(F.coalesce("number_of_nights", F.lit(0))).cast("bigint").alias("nights"),
        F.coalesce(F.sum("host_payout"), F.lit(0.0)).alias("host_payout"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
    )
    repeat_stays = repeats.where(F.col("is_repeat")).groupBy("listing_id").agg(
        F.count("*").alias("repeat_stays")
    )
    return per_listing.join(repeat_stays, "listing_id", "left").select(
        "listing_id", "bookings", "nights", "host_payout", "rated", "avg_rating",
        F.coalesce("repeat_stays", F.lit(0)).cast("bigint").alias("repeat_stays"),
    )


def payout_identity_check(coerced: DataFrame) -> DataFrame:
    """Stored bookings breaking one of the payout identities that hold on sound confirmations."""
    total = F.col("total_nights_cost")
    cleaning = F.col("cleaning_fee")
    nights = F.col("number_of_nights")

    def close(a: Column, b: Column) -> Column:
        return F.abs(a - b) < 0.005

    host_ok = close(F.col("host_payout"), total + cleaning + F.col("host_service_fee"))
    guest_ok = close(
        F.col("guest_payout"), total + cleaning + F.col("guest_service_fee") + F.col("tourist_tax")
    )
    price_ok = F.when(nights != 0, close(F.col("price_by_night"), F.round(total / nights, 2)))
    checked = coerced.select(
        "page_id", "confirmation_code",
        host_ok.alias("host_ok"), guest_ok.alias("guest_ok"), price_ok.alias("price_ok"),
    )
    return checked.where(~F.col("host_ok") | ~F.col("guest_ok") | ~F.col("price_ok"))
