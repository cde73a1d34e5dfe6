import os
import tempfile

from stayflow import schemas
from stayflow.plans import ingest, writers
from stayflow.sources.tables import Tables

RUN_TS = "2026-02-01 00:00:00"


def test_blocked_sync_replay_adds_nothing(spark, sf0001):
    t = Tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="stayflow-run-")
    first = ingest.run_blocked_sync(spark, sf0001, out, RUN_TS)
    assert first["inserted_periods"] > 0
    stored_after = t.blocked_pages.unionByName(spark.read.schema(schemas.PAGES).parquet(os.path.join(out, "blocked_pages")))
    assert ingest.blocked_sync(t.ical_feeds, stored_after).count() == 0


def test_dashboard_refresh_writes_every_summary(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stayflow-dash-")
    counts = writers.run_dashboard_refresh(spark, sf0001, out, 2024)
    assert set(counts) == {"arrival_years", "payout_by_nights", "price_by_month", "nights_by_month"}
    assert counts["arrival_years"] > 0
