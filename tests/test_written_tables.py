"""What the scheduled runs leave in their tables."""

import tempfile

from pyspark.sql import functions as F

from stayflow.operators import mail
from stayflow.plans import ingest, writers
from stayflow.sources.tables import Tables

RUN_TS = "2026-02-01 00:00:00"


def test_second_run_over_the_same_folder_adds_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stayflow-run-")
    first = ingest.run_booking_ingest(spark, sf0001, out, RUN_TS)
    assert first["bookings"] == spark.read.parquet(f"{out}/bookings").count() > 0
    assert set(ingest.run_booking_ingest(spark, sf0001, out, RUN_TS).values()) == {0}
    assert ingest.run_blocked_sync(spark, sf0001, out, RUN_TS)["inserted_periods"] > 0
    assert ingest.run_blocked_sync(spark, sf0001, out, RUN_TS)["inserted_periods"] == 0


def test_a_later_run_makes_no_second_page(spark, sf0001):
    out = tempfile.mkdtemp(prefix="stayflow-run-")
    for run, table in ((writers.run_booking_pages_write, "booking_pages"), (writers.run_blocked_pages_write, "blocked_pages")):
        assert run(spark, sf0001, out, RUN_TS)[table] > 0
        assert run(spark, sf0001, out, "2026-02-02 00:00:00")[table] == 0


def test_deleting_events_keeps_those_without_summary(spark, sf001):
    events = Tables(spark, sf001).calendar_events.distinct()
    without = events.where("summary IS NULL").count()
    doomed = events.where("summary LIKE '% - %'").select("listing_id", F.substring_index("summary", " - ", -1).alias("confirmation_code")).limit(3)
    out = tempfile.mkdtemp(prefix="stayflow-run-")
    written = writers.run_events_delete(spark, sf001, out, spark.createDataFrame(doomed.collect(), doomed.schema))
    kept = spark.read.parquet(f"{out}/calendar_events")
    assert without > 0 and kept.where("summary IS NULL").count() == without
    assert written["calendar_events"] == kept.count() < events.count()


def test_review_name_is_a_whole_word(spark):
    # Made-up subjects.
    rows = [("TR : 15 étoiles",), ("TR : Ana a laissé 15 étoiles",), ("TR: Bo left a 4-star review",), ("Fwd: Bo left a 4-star review",)]
    got = mail.classify(spark.createDataFrame(rows, "subject string")).select("class", "full_name", "rating").collect()
    assert list(map(tuple, got)) == [("none", None, None), ("review", "Ana", 15), ("review", "Bo", 4), ("none", None, None)]
