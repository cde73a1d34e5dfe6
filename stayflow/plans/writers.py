"""Scheduled runs that execute a job and write its outputs.

Every ``run_*`` function reads the exports in ``tables_dir`` and writes below
``out_dir`` (shared storage on a cluster). Stores are append-only where the
original flow inserts rows, and whole tables are rewritten where it updates
or deletes them, always into the run's own folder, never over the input.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import analytics, blocked, bookings, calendar, cancellations, extract, mail, quality, ratings
from stayflow.plans import jobs
from stayflow.sinks import csv_files
from stayflow.sinks import pages as page_sink
from stayflow.sources import ical, pages
from stayflow.sources.tables import Tables
from stayflow.streaming.stores import append_new

log = logging.getLogger(__name__)


def _append(df: DataFrame, out_dir: str, name: str, key: list[str] | None = None) -> int:
    """Append rows that the store lacks, by ``key`` or by all columns; returns how many were added."""
    return append_new(df.sparkSession, df, os.path.join(out_dir, name), key or df.columns)


def _overwrite(df: DataFrame, out_dir: str, name: str) -> int:
    path = os.path.join(out_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def _stage(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write an intermediate result once and read it back, cutting the lineage."""
    path = os.path.join(out_dir, "_staging", name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_booking_quality(spark: SparkSession, tables_dir: str, out_dir: str, strict: bool = False) -> dict[str, int]:
    """Write valid extracted bookings and quarantine rejects with their first reason."""
    t = Tables(spark, tables_dir)
    checked = _stage(quality.with_reject_reason(extract.booking_extract(t.mail_messages)), out_dir, "checked")
    if strict:
        quality.assert_no_rejects(checked)
    valid = checked.where(F.col("reject_reason").isNull()).select(*extract.EXTRACT_COLUMNS)
    rejects = checked.where(F.col("reject_reason").isNotNull()).select(
        "message_id", "listing_id", "seq", "confirmation_code", "reject_reason"
    )
    return {"valid": _append(valid, out_dir, "bookings_valid"), "rejects": _append(rejects, out_dir, "quarantine")}


def run_booking_backfill(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Rebuild the whole booking table from the mail archive; rejects go to their own table."""
    t = Tables(spark, tables_dir)
    checked = _stage(quality.with_reject_reason(extract.booking_extract(t.mail_messages)), out_dir, "checked")
    valid = checked.where(F.col("reject_reason").isNull()).select(*jobs.BACKFILL_COLUMNS)
    rejects = checked.where(F.col("reject_reason").isNotNull()).select("message_id", "reject_reason")
    return {"bookings": _overwrite(valid, out_dir, "bookings"), "rejects": _overwrite(rejects, out_dir, "rejects")}


def run_booking_pages_write(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: str) -> dict[str, int]:
    """Append pages for new valid bookings to the booking store."""
    rendered = jobs.booking_pages_write(spark, tables_dir, run_ts)
    return {"booking_pages": _append(page_sink.as_page_rows(rendered, run_ts), out_dir, "booking_pages", ["id"])}


def run_blocked_pages_write(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: str) -> dict[str, int]:
    """Append pages for new blocked periods to the blocked-period store."""
    rendered = jobs.blocked_pages_write(spark, tables_dir, run_ts)
    return {"blocked_pages": _append(page_sink.as_page_rows(rendered, run_ts), out_dir, "blocked_pages", ["id"])}


def run_mail_triage(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the label changes of unread inbox mail."""
    return {"triage_labels": _append(jobs.mail_triage(spark, tables_dir), out_dir, "triage_labels")}


def run_mail_mark_read(spark: SparkSession, tables_dir: str, out_dir: str, label: str = "reserved") -> dict[str, int]:
    """Write the acknowledged labels of unread mail carrying ``label``."""
    return {"acknowledged": _append(jobs.mail_mark_read(spark, tables_dir, label), out_dir, "acknowledged")}


def run_ratings_attach(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Append rating assignments to their own table and write unmatched reviews."""
    t = Tables(spark, tables_dir)
    reviews = ratings.review_mails(mail.classify(mail.distinct_messages(t.mail_messages)))
    coerced = bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages))
    assignments, unmatched = ratings.ratings_attach(reviews, ratings.stored_candidates(coerced))
    return {
        "rating_assignments": _append(assignments, out_dir, "rating_assignments"),
        "unmatched_reviews": _append(unmatched, out_dir, "unmatched_reviews"),
    }


def run_review_ratings_sync(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Rate bookings from unread review mail, write unmatched reviews, then acknowledge the mail."""
    t = Tables(spark, tables_dir)
    review_label = mail.label_id(t.mail_labels, "review")
    unread = mail.distinct_messages(t.mail_messages).where(
        mail.has_label(F.lit(mail.UNREAD)) & (mail.has_label(F.lit(mail.INBOX)) | mail.has_label(review_label))
    )
    classified = mail.classify(unread)
    reviews = ratings.review_mails(classified)
    coerced = bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages))
    assignments, unmatched = ratings.ratings_attach(reviews, ratings.stored_candidates(coerced))
    counts = {
        "rating_assignments": _append(assignments, out_dir, "rating_assignments"),
        "unmatched_reviews": _append(unmatched, out_dir, "unmatched_reviews"),
    }
    acknowledged = classified.where(F.col("class") == "review").select(
        "message_id", F.array_remove("labelIds", mail.UNREAD).alias("labelIds")
    )
    counts["acknowledged"] = _append(acknowledged, out_dir, "acknowledged")
    return counts


def run_bookings_current(spark: SparkSession, tables_dir: str, out_dir: str, assignments_path: str | None = None) -> dict[str, int]:
    """Write the current booking table, merging rating assignments (given, or computed from review mail)."""
    t = Tables(spark, tables_dir)
    coerced = bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages))
    if assignments_path:
        assignments = spark.read.parquet(assignments_path)
    else:
        reviews = ratings.review_mails(mail.classify(mail.distinct_messages(t.mail_messages)))
        assignments, _ = ratings.ratings_attach(reviews, ratings.stored_candidates(coerced))
    return {"bookings_current": _overwrite(bookings.bookings_current(coerced, assignments), out_dir, "bookings_current")}


def run_bookings_archive(spark: SparkSession, tables_dir: str, out_dir: str, codes: DataFrame) -> dict[str, int]:
    """Write the booking table with ``archived`` set for the given codes, and the counts per code."""
    t = Tables(spark, tables_dir)
    flat = pages.booking_pages_flatten(t.booking_pages)
    return {
        "booking_pages": _overwrite(bookings.bookings_archive_table(t.booking_pages, flat, codes), out_dir, "booking_pages"),
        "archived_counts": _overwrite(bookings.bookings_archive_counts(flat, codes), out_dir, "archived_counts"),
    }


def run_cancellations_apply(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the booking and event tables without the cancelled stays, then acknowledge the notices."""
    t = Tables(spark, tables_dir)
    notices = _stage(cancellations.cancellation_notices(t.mail_messages), out_dir, "cancellation_notices")
    flat = pages.booking_pages_flatten(t.booking_pages)
    counts = {
        "cancellations": _overwrite(cancellations.cancellation_counts(notices, flat, t.calendar_events), out_dir, "cancellations"),
        "booking_pages": _overwrite(bookings.bookings_archive_table(t.booking_pages, flat, notices), out_dir, "booking_pages"),
        "calendar_events": _overwrite(cancellations.events_after(notices, t.calendar_events), out_dir, "calendar_events"),
    }
    # Acknowledge last, once everything above has been written.
    counts["mail_messages"] = _overwrite(cancellations.acknowledged_mail(notices, t.mail_messages), out_dir, "mail_messages")
    return counts


def run_blocked_refresh(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: str) -> dict[str, int]:
    """Write the blocked-period table with new periods added and lifted ones archived."""
    t = Tables(spark, tables_dir)
    flat = jobs.dated_blocked_pages(t.blocked_pages)
    periods = _stage(blocked.blocked_refresh(t.ical_feeds, ical.ical_events(t.ical_feeds), flat), out_dir, "blocked_refresh")
    new = periods.where("NOT is_stored AND lifted_at IS NULL")
    # A period that comes back after it was archived gets a page of its own.
    rows = page_sink.as_page_rows(blocked.blocked_pages_write(new, run_ts), run_ts).withColumn("id", F.sha2(F.concat_ws("|", "id", F.lit(run_ts)), 256))
    table = blocked.lifted_archived(t.blocked_pages, flat, periods).unionByName(rows)
    return {"new_periods": new.count(), "blocked_pages": _overwrite(table, out_dir, "blocked_pages.parquet")}


def run_csv_snapshot(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Save the stored bookings and blocked periods as CSV files for the dashboard."""
    t = Tables(spark, tables_dir)
    csv_files.write_bookings(bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages)), os.path.join(out_dir, "bookings_csv"))
    csv_files.write_blocked_periods(pages.blocked_pages_flatten(t.blocked_pages), os.path.join(out_dir, "blocked_csv"))


def run_events_purge(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Write the event table without booking-style events."""
    t = Tables(spark, tables_dir)
    kept = t.calendar_events.distinct().where(~F.coalesce(F.col("summary"), F.lit("")).contains(" - "))
    return {"calendar_events": _overwrite(kept, out_dir, "calendar_events")}


def run_events_delete(spark: SparkSession, tables_dir: str, out_dir: str, codes: DataFrame) -> dict[str, int]:
    """Write the event table without events whose summary holds one of the listing's codes."""
    t = Tables(spark, tables_dir)
    return {"calendar_events": _overwrite(calendar.events_left(t.calendar_events, codes), out_dir, "calendar_events")}


def run_events_write(spark: SparkSession, tables_dir: str, out_dir: str) -> dict[str, int]:
    """Append event documents for stored bookings lacking an event."""
    return {"calendar_events": _append(jobs.events_write(spark, tables_dir), out_dir, "calendar_events", ["listing_id", "id"])}


def run_dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str, year: int | None = jobs.REPORT_YEAR) -> dict[str, int]:
    """Validate the stored bookings, then write every dashboard summary for ``year``."""
    t = Tables(spark, tables_dir)
    flat = pages.booking_pages_flatten(t.booking_pages)
    bookings.check_required_columns(flat)
    coerced = _stage(bookings.booking_coerce(flat), out_dir, "coerced")
    in_year = bookings.bookings_in_year(coerced, year)
    summaries = {
        "arrival_years": analytics.arrival_years(coerced),
        "payout_by_nights": analytics.payout_by_nights_long(analytics.payout_by_nights(in_year)),
        "price_by_month": analytics.price_by_month(in_year),
        "nights_by_month": analytics.nights_by_month(in_year),
    }
    counts = {name: _overwrite(df, out_dir, name) for name, df in summaries.items()}
    log.info("dashboard refresh counts: %s", counts)
    return counts
