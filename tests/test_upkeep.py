"""Jobs that keep the stores in line with mail and feeds, and that save them as files."""

import datetime
import tempfile

from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.operators import bookings, cancellations, reconcile
from stayflow.plans import jobs, writers
from stayflow.sinks import csv_files
from stayflow.sources import pages
from stayflow.sources.tables import Tables

D = datetime.date
T = datetime.datetime


def coerced_rows(spark, rows):
    """Typed bookings from dicts; columns that aren't given are null."""
    schema = bookings.booking_coerce(pages.booking_pages_flatten(spark.createDataFrame([], schemas.PAGES))).schema
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def test_catchup_adds_up_and_a_second_pass_adds_nothing(spark, sf001):
    store = tempfile.mkdtemp(prefix="stayflow-catchup-")
    first = jobs.store_catchup(spark, sf001, store_dir=store).collect()
    assert sum(r.stored_bookings for r in first) == jobs.bookings_new(spark, sf001).count() > 0
    assert sum(r.stored_periods for r in first) == jobs.blocked_sync(spark, sf001).count() > 0
    assert all(r.confirmations == r.rejected + r.known_bookings + r.stored_bookings for r in first)
    again = jobs.store_catchup(spark, sf001, store_dir=store).collect()
    assert [(r.year, r.confirmations, r.rejected, 0, 0) for r in first] == [(r.year, r.confirmations, r.rejected, r.stored_bookings, r.stored_periods) for r in again]


def test_csv_files_keep_odd_text(spark):
    # Made-up bookings with text that files tend to spoil.
    names = ['a,b', 'say "hi"', '"', "two\nlines", "cr\r\nlf", "bare\rcr", "back\\slash\\", ' \t outer ', "#no comment", "é–☂", None, "\\\"", "x\\n"]
    rows = [{"listing_id": 7 + i % 2, "page_id": str(i), "name": n, "city": n, "host_service_tax": "3.0 %", "arrival_date": D(2024, 2, 29), "number_of_adults": 2,
             "host_payout": 0.1 + i, "rating": None, "insert_date": T(2024, 1, 1, 23, 59, 58, 999_000)} for i, n in enumerate(names * 2)]
    before = coerced_rows(spark, rows)
    path = tempfile.mkdtemp(prefix="stayflow-csv-") + "/bookings"
    csv_files.write_bookings(before, path)
    after = csv_files.read_bookings(spark, path)
    expected = before.withColumn("insert_date", F.date_trunc("second", "insert_date")).select(*after.columns)
    assert after.dtypes == expected.dtypes
    assert sorted(map(repr, after.collect())) == sorted(map(repr, expected.collect()))


def test_csv_snapshot_equals_the_stored_tables(spark, sf001):
    out = tempfile.mkdtemp(prefix="stayflow-csv-")
    after = jobs.csv_snapshot(spark, sf001, out)
    t = Tables(spark, sf001)
    before = bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages)).withColumn("insert_date", F.date_trunc("second", "insert_date")).select(*after.columns)
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    periods = csv_files.read_blocked_periods(spark, f"{out}/blocked_periods")
    stored = pages.blocked_pages_flatten(t.blocked_pages).where("NOT archived").select(*periods.columns)
    assert stored.exceptAll(periods).isEmpty() and periods.exceptAll(stored).isEmpty()
    header = spark.read.text(f"{out}/blocked_periods").first()[0]
    assert header == "start_date,end_date,Name,Insert Date,Duration,blocked_days,month_year"


def test_feed_and_store_disagree_in_three_ways(spark):
    # Made-up feed and bookings.
    event = lambda code, start, end: f"BEGIN:VEVENT\r\nDTSTART;VALUE=DATE:{start}\r\nDTEND:{end}\r\nDESCRIPTION:See https://x.example/hosting/reser\r\n vations/details/{code}\\nBye\r\nEND:VEVENT\r\n"
    old = event("GONE000000", "20240101", "20240102")
    new = event("SAME000000", "20240701", "20240703") + event("MISSED0000", "20240801", "20240802") + event("MISSED0000", "20240705", "20240802")
    new += event("MOVED00000", "20240901", "20240903") + event("TOOLONG00000", "20240901", "20240903")
    feeds = spark.createDataFrame([(1, T(2024, 6, 1), "u", old), (1, T(2024, 6, 10, 12), "u", new), (1, T(2024, 6, 10, 12), "u", new)], schemas.ICAL_FEEDS)
    stay = lambda code, start, end, created=T(2024, 1, 1), listing=1: {"listing_id": listing, "page_id": code, "confirmation_code": code, "arrival_date": start, "departure_date": end, "created_time": created}
    stored = [
        stay("SAME000000", D(2024, 7, 1), D(2024, 7, 3)), stay("MOVED00000", D(2024, 9, 2), D(2024, 9, 3)), stay("VANISHED00", D(2024, 6, 10), D(2024, 6, 12)),
        stay("PAST000000", D(2024, 6, 9), D(2024, 6, 12)), stay("LATER00000", D(2024, 8, 1), None, T(2024, 6, 11)), stay("NOFEED0000", D(2024, 8, 1), None, listing=2),
    ]
    found = {r.confirmation_code: tuple(r)[2:] for r in reconcile.feed_reconcile(feeds, coerced_rows(spark, stored)).collect()}
    assert found == {
        "MISSED0000": ("not_stored", D(2024, 7, 5), D(2024, 8, 2), None, None),
        "MOVED00000": ("dates_differ", D(2024, 9, 1), D(2024, 9, 3), D(2024, 9, 2), D(2024, 9, 3)),
        "VANISHED00": ("not_in_feed", None, None, D(2024, 6, 10), D(2024, 6, 12)),
    }


def test_cancellations_are_applied_once(spark, sf001):
    out = tempfile.mkdtemp(prefix="stayflow-cancel-")
    t = Tables(spark, sf001)
    for name in ("booking_pages", "calendar_events", "mail_messages"):
        getattr(t, name).write.parquet(f"{out}/in/{name}.parquet")
    writers.run_cancellations_apply(spark, f"{out}/in", f"{out}/run")
    first = {r.confirmation_code: (r.archived_pages, r.deleted_events) for r in spark.read.parquet(f"{out}/run/cancellations").collect()}
    assert sum(a for a, _ in first.values()) > 0
    for name in ("booking_pages", "calendar_events", "mail_messages"):
        spark.read.parquet(f"{out}/run/{name}").write.parquet(f"{out}/next/{name}.parquet")
    second = {r.confirmation_code: (r.archived_pages, r.deleted_events) for r in jobs.cancellations_apply(spark, f"{out}/next").collect()}
    assert second == dict.fromkeys(first, (0, 0))
    after = Tables(spark, f"{out}/next")
    assert after.booking_pages.where("archived").count() == t.booking_pages.where("archived").count() + sum(a for a, _ in first.values())
    assert after.calendar_events.count() <= t.calendar_events.count() - sum(d for _, d in first.values())
    assert after.calendar_events.where("summary IS NULL").count() == t.calendar_events.where("summary IS NULL").count()
    notices = cancellations.cancellation_notices(after.mail_messages).select(F.col("message_id").alias("id"))
    assert after.mail_messages.join(notices, "id").where("array_contains(labelIds, 'UNREAD')").isEmpty()


def test_cancellation_subjects(spark):
    # Made-up subjects.
    subjects = {"Réservation annulée : HM12345678": "HM12345678", "TR : RÉSERVATION ANNULÉE :hm12345678 (Ann)": "hm12345678", "Réservation annulée : HM123456789": None, "Réservation annulée HM12345678": None, None: None}
    rows = [(str(i), 1, i, T(2024, 1, 1), [], "", ([("Subject", s)], [])) for i, s in enumerate(subjects)]
    found = cancellations.cancellation_notices(spark.createDataFrame(rows, schemas.MAIL_MESSAGES))
    assert {r.message_id: r.confirmation_code for r in found.collect()} == {str(i): c for i, c in enumerate(subjects.values()) if c}
