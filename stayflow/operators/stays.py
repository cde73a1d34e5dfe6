"""Reports on stays by date: what each month earned, how early it was booked, and when to clean."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days before a month begins at which its booked nights are counted.
LEAD_TIMES = (0, 30, 60, 90, 180)


def revenue_by_month(stays: DataFrame) -> DataFrame:
    """Nights, host payout and tourist tax of each listing and month, amounts spread evenly over a stay's nights.

    Each stay makes a row for each month that it touches, not for each night. One without a night counts
    wholly in its arrival month.
    """
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    nights = F.greatest(F.datediff(departure, arrival), F.lit(0))
    last_night = F.greatest(F.date_sub(departure, 1), arrival)
    months = F.sequence(F.trunc(arrival, "month"), F.trunc(last_night, "month"), F.expr("INTERVAL 1 MONTH"))
    rows = stays.select("listing_id", "arrival_date", "departure_date", "host_payout", "tourist_tax", nights.alias("nights"), F.explode(months).alias("month"))
    here = F.when(F.col("nights") > 0, F.datediff(F.least(departure, F.add_months("month", 1)), F.greatest(arrival, "month"))).otherwise(0)
    share = F.when(F.col("nights") > 0, here / F.col("nights")).otherwise(1.0)
    amount = lambda c: F.sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * share).alias(c)
    return rows.groupBy("listing_id", F.date_format("month", "yyyy-MM").alias("month")).agg(
        F.sum(here).cast("long").alias("nights"), amount("host_payout"), amount("tourist_tax")
    )


def cleaning_schedule(stays: DataFrame) -> DataFrame:
    """Each listing's departure days with the next arrival, the days until then and the guests who arrive.

    Arrivals and departures are reduced to one row for each listing and day; then each listing's days are
    read once, from the last to the first, with the arrival seen last.
    """
    real = stays.where(F.col("departure_date") > F.col("arrival_date"))
    guests = F.coalesce("number_of_adults", F.lit(1)) + F.coalesce("number_of_children", F.lit(0))
    arrivals = real.select("listing_id", F.col("arrival_date").alias("day"), guests.alias("guests"), F.lit(False).alias("departs"))
    departures = real.select("listing_id", F.col("departure_date").alias("day"), F.lit(None).cast("int").alias("guests"), F.lit(True).alias("departs"))
    days = arrivals.union(departures).groupBy("listing_id", "day").agg(F.sum("guests").cast("int").alias("guests"), F.max("departs").alias("departs"))
    backwards = Window.partitionBy("listing_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(F.col("guests").isNotNull(), F.struct("day", "guests")), ignorenulls=True).over(backwards)
    return days.withColumn("next", following).where("departs").select(
        "listing_id",
        F.col("day").alias("cleaning_date"),
        F.col("next.day").alias("next_arrival"),
        F.datediff("next.day", "day").alias("days_free"),
        F.col("next.guests").alias("next_guests"),
    )


def booking_pace(stays: DataFrame, lead_times: Sequence[int] = LEAD_TIMES) -> DataFrame:
    """Nights of each listing and month that were booked some days before the month began, and a year earlier.

    One row for each lead time, in days. Stays without a booking day (mail_date) or a night take no part.
    Each stay makes a row for each month that it touches, whatever the number of lead times.
    """
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    booked = stays.where(F.col("mail_date").isNotNull() & (departure > arrival)).select(
        "listing_id", "arrival_date", "departure_date", F.to_date("mail_date").alias("booked_on"),
        F.explode(F.sequence(F.trunc(arrival, "month"), F.trunc(F.date_sub(departure, 1), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    here = F.datediff(F.least(departure, F.add_months("month", 1)), F.greatest(arrival, "month")).cast("long")
    by_then = [F.sum(F.when(F.col("booked_on") <= F.date_sub("month", days), here).otherwise(0)) for days in lead_times]
    months = booked.groupBy("listing_id", "month").agg(F.array(*by_then).alias("booked"), F.sum(here).alias("final_nights"))
    year_before = Window.partitionBy("listing_id").orderBy(F.year("month") * 12 + F.month("month")).rangeBetween(-12, -12)
    months = months.withColumn("booked_last_year", F.first("booked").over(year_before))
    leads = F.array(*(F.struct(F.lit(days).alias("days_before"), F.lit(i).alias("at")) for i, days in enumerate(lead_times)))
    return months.withColumn("lead", F.explode(leads)).select(
        "listing_id",
        F.date_format("month", "yyyy-MM").alias("month"),
        "lead.days_before",
        F.get("booked", F.col("lead.at")).alias("nights"),
        "final_nights",
        F.coalesce(F.get("booked_last_year", F.col("lead.at")), F.lit(0)).cast("long").alias("nights_last_year"),
    )
