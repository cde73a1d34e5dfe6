"""Feed snapshots as a stream: store new short unavailability periods exactly once.

Each micro-batch parses its snapshots, keeps blocks of at most seven days
and appends the periods that neither the page store nor earlier batches
hold. The checkpoint records which files were processed; the idempotent
append makes replays harmless, and a period dropped by a later snapshot
stays stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.operators import blocked
from stayflow.session import use_utc
from stayflow.sinks import pages as page_sink
from stayflow.sources import ical, pages
from stayflow.streaming.stores import append_new, read_store, stream_files

PERIODS = "blocked_periods"


def run_blocked_stream(
    spark: SparkSession,
    feeds_path: str,
    blocked_pages: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    run_ts: str,
    max_files_per_trigger: int | None = 1,
) -> None:
    """Process every feed file not yet seen by the checkpoint, then stop."""
    use_utc(spark)
    initial = blocked.stored_periods(pages.blocked_pages_flatten(blocked_pages))
    path = os.path.join(store_dir, PERIODS)

    def process(batch: DataFrame, batch_id: int) -> None:
        periods = blocked.blocked_periods(ical.ical_events(batch))
        stored = initial.unionByName(
            read_store(spark, path, _period_schema(spark)).select(*blocked.PERIOD_KEY)
        )
        new = blocked.blocked_new(periods, stored)
        rendered = blocked.blocked_pages_write(new, run_ts).join(new, blocked.PERIOD_KEY)
        append_new(spark, rendered.select(*blocked.PERIOD_KEY, "name", "properties"), path, blocked.PERIOD_KEY)

    query = (
        stream_files(spark, feeds_path, schemas.ICAL_FEEDS, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _period_schema(spark: SparkSession):
    return spark.createDataFrame(
        [], "listing_id bigint, start_date date, end_date date, name string, properties string"
    ).schema


def stored_stream_periods(spark: SparkSession, store_dir: str) -> DataFrame:
    """Periods stored by the stream so far."""
    return read_store(spark, os.path.join(store_dir, PERIODS), _period_schema(spark)).select(
        "listing_id", "start_date", "end_date", "name"
    )


def page_rows(spark: SparkSession, store_dir: str, run_ts: str) -> DataFrame:
    """The stored periods in the page-store table layout."""
    rows = read_store(spark, os.path.join(store_dir, PERIODS), _period_schema(spark))
    return page_sink.as_page_rows(rows.select("listing_id", F.col("properties")), run_ts)
