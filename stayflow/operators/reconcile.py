"""Calendar feeds compared with the stored bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.operators.bookings import latest_per_code
from stayflow.sources import ical


def feed_reconcile(feeds: DataFrame, coerced: DataFrame) -> DataFrame:
    """One row for each stay on which a listing's latest feed and the stored bookings disagree.

    ``not_stored``: the confirmation was missed. ``dates_differ``: the stay was changed. ``not_in_feed``: a
    stay that was stored before the feed was fetched and begins later is gone, so it was probably cancelled.
    """
    snapshots = feeds.groupBy("listing_id").agg(F.max("fetched_at").alias("fetched_at"))
    in_feed = ical.latest_stays(feeds).select(
        "listing_id", "confirmation_code", F.col("start_date").alias("feed_arrival"), F.col("end_date").alias("feed_departure"), F.lit(True).alias("in_feed")
    )
    stored = latest_per_code(coerced.where(F.col("confirmation_code").isNotNull())).select(
        "listing_id",
        "confirmation_code",
        F.col("arrival_date").alias("stored_arrival"),
        F.col("departure_date").alias("stored_departure"),
        "created_time",
        F.lit(True).alias("is_stored"),
    )
    both = in_feed.join(stored, ["listing_id", "confirmation_code"], "full").join(snapshots, "listing_id")
    same = F.col("feed_arrival").eqNullSafe(F.col("stored_arrival")) & F.col("feed_departure").eqNullSafe(F.col("stored_departure"))
    expected = (F.col("created_time") <= F.col("fetched_at")) & (F.col("stored_arrival") >= F.to_date("fetched_at"))
    issue = (
        F.when(F.col("is_stored").isNull(), "not_stored")
        .when(F.col("in_feed").isNotNull(), F.when(~same, "dates_differ"))
        .when(expected, "not_in_feed")
    )
    return both.withColumn("issue", issue).where("issue IS NOT NULL").select(
        "listing_id", "confirmation_code", "issue", "feed_arrival", "feed_departure", "stored_arrival", "stored_departure"
    )
