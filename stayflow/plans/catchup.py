"""Catching up on an archive of exports, one run for each, over a store that grows from run to run.

The stores of bookings and blocked periods are dealt into folders by a hash of their keys. A run reads only
the folders that its own keys can be in, and adds what they lack, so that a repeated run adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import blocked, extract, quality
from stayflow.session import checkpoint_root, fresh_subdir
from stayflow.sinks import pages as page_sink
from stayflow.sources import ical, pages
from stayflow.sources.tables import Tables
from stayflow.streaming.stores import KeyedStore

LOG_SCHEMA = "year int, confirmations long, rejected long, known_bookings long, stored_bookings long, stored_periods long"


def _in_year(time: str, year: int):
    """A range of instants, which reaches the scan as a filter."""
    start = lambda y: F.lit(f"{y:04d}-01-01 00:00:00").cast("timestamp")
    return (F.col(time) >= start(year)) & (F.col(time) < start(year + 1))


class Archive:
    """Exports of one calendar year each, and the stores that their runs fill."""

    def __init__(self, spark: SparkSession, tables: Tables, store_dir: str):
        """Open the stores below store_dir; new ones begin with the live pages of the page store."""
        self.spark, self.tables = spark, tables
        self.bookings = KeyedStore(spark, os.path.join(store_dir, "bookings"), "listing_id long, confirmation_code string, properties string", ["confirmation_code"])
        self.periods = KeyedStore(spark, os.path.join(store_dir, "blocked_periods"), "listing_id long, start_date date, end_date date, name string", blocked.PERIOD_KEY)
        if not self.bookings.exists():
            codes = quality.stored_codes(pages.booking_pages_flatten(tables.booking_pages))
            self.bookings.append(codes.select(F.lit(None).cast("long").alias("listing_id"), "confirmation_code", F.lit(None).cast("string").alias("properties")))
        if not self.periods.exists():
            stored = blocked.stored_periods(pages.blocked_pages_flatten(tables.blocked_pages))
            self.periods.append(stored.withColumn("name", F.lit(None).cast("string")))

    def years(self) -> list[int]:
        """Years with mail or feeds, oldest first."""
        times = self.tables.mail_messages.select(F.year("received_at").alias("year")).union(self.tables.ical_feeds.select(F.year("fetched_at")))
        return sorted(row["year"] for row in times.distinct().collect())

    def confirmations(self) -> DataFrame:
        """Extracted confirmations of all exports, written once and dealt by ``export``, the year they belong to."""
        mails = extract.extracted_fields(extract.match_rules(extract.reservation_mails(self.tables.mail_messages)))
        rows = mails.select(*extract.EXTRACT_COLUMNS, F.year("received_at").alias("export")).dropDuplicates(["message_id"])
        staging = fresh_subdir(checkpoint_root(self.spark), "catchup-confirmations")
        rows.write.partitionBy("export").parquet(staging)
        return self.spark.read.schema(rows.schema).parquet(staging)

    def run(self, year: int, confirmations: DataFrame, run_ts: str) -> tuple[int, ...]:
        """Store what the year's export has and the stores lack; the counts of LOG_SCHEMA."""
        checked = quality.with_reject_reason(confirmations.where(F.col("export") == year))
        counts = checked.agg(F.count(F.lit(1)).alias("all"), F.count("reject_reason").alias("rejected")).first()
        stored = self.bookings.append(page_sink.booking_pages_write(checked.where("reject_reason IS NULL"), run_ts))

        feeds = self.tables.ical_feeds.where(_in_year("fetched_at", year))
        periods = blocked.blocked_periods(ical.ical_events(feeds)).groupBy(*blocked.PERIOD_KEY).agg(F.min("name").alias("name"))
        known = counts["all"] - counts["rejected"] - stored
        return year, counts["all"], counts["rejected"], known, stored, self.periods.append(periods)


def catch_up(spark: SparkSession, tables: Tables, store_dir: str, run_ts: str) -> DataFrame:
    """Run all exports, oldest first, and return one row for each with what it found and added."""
    archive = Archive(spark, tables, store_dir)
    confirmations = archive.confirmations()
    return spark.createDataFrame([archive.run(year, confirmations, run_ts) for year in archive.years()], LOG_SCHEMA)
