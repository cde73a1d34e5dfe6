"""The mail flow and the feed flow as composed DataFrame plans.

``booking_ingest`` runs one pass of the mail flow over a set of messages and
the current stores; it returns every output as a lazy DataFrame. The
``run_*`` functions execute a plan and write its outputs, staging the
extracted bookings once so later steps reuse them instead of recomputing the
regex work.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.operators import blocked, bookings, calendar, extract, mail, quality, ratings
from stayflow.sinks import pages as page_sink
from stayflow.streaming.stores import append_new, read_store
from stayflow.sources import ical, pages

log = logging.getLogger(__name__)

INGEST_COLUMNS = [
    "listing_id", "seq", "confirmation_code", "name", "arrival_date", "departure_date",
    "number_of_nights", "host_payout", "guest_payout", "has_event", "has_conflict", "rating",
]


@dataclass
class IngestOutputs:
    """Everything one mail-flow pass produces."""

    bookings: DataFrame          # stored bookings with event, conflict and rating
    checked: DataFrame           # every extracted reservation mail with its reject reason
    pages: DataFrame             # page-store rows to append
    events: DataFrame            # event documents to append
    ratings: DataFrame           # rating assignments for stored pages
    code_ratings: DataFrame      # rating assignments for bookings of this or earlier passes, by code
    unmatched_reviews: DataFrame
    triage: DataFrame            # relabelled unread inbox mail
    acknowledged: DataFrame      # processed reservation and review mail without UNREAD


def in_scope_messages(messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Messages carrying UNREAD together with INBOX, ``reserved`` or ``review``, repeated rows included."""
    reserved = mail.label_id(labels, "reserved")
    review = mail.label_id(labels, "review")
    slim = mail.message_fields(messages)
    return slim.where(
        mail.has_label(F.lit(mail.UNREAD))
        & (mail.has_label(F.lit(mail.INBOX)) | mail.has_label(reserved) | mail.has_label(review))
    )


def extract_checked(classified: DataFrame) -> DataFrame:
    """Reservation mails extracted and checked: booking_extract columns plus reject_reason."""
    reservations = mail.with_language_and_date(
        mail.decode_fields(classified.where(F.col("class") == "reservation").drop("class", "full_name", "rating"))
    )
    fields = extract.extracted_fields(extract.match_rules(reservations)).select(*extract.EXTRACT_COLUMNS).dropDuplicates(["message_id"])
    return quality.with_reject_reason(fields)


def _stays_from_valid(valid: DataFrame) -> DataFrame:
    return valid.select(
        "listing_id",
        "confirmation_code",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce("number_of_adults", F.lit(1)).alias("number_of_adults"),
        F.coalesce("number_of_children", F.lit(0)).alias("number_of_children"),
        F.coalesce("country", F.lit("France")).alias("country"),
        F.col("arrival_date").cast("timestamp").alias("start_time"),
        F.col("departure_date").cast("timestamp").alias("end_time"),
        "seq",
    )


def booking_ingest(
    messages: DataFrame,
    labels: DataFrame,
    booking_pages: DataFrame,
    events: DataFrame,
    calendars: DataFrame,
    listings: DataFrame,
    run_ts: str,
    checked: DataFrame | None = None,
    prior_candidates: DataFrame | None = None,
    in_scope: DataFrame | None = None,
    flat_pages: DataFrame | None = None,
    keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> IngestOutputs:
    """One pass of the mail flow.

    ``checked``, ``in_scope`` and ``flat_pages`` may be given as staged copies of the outputs of
    ``extract_checked``, ``in_scope_messages`` and ``booking_pages_flatten``. ``keep`` gets what several
    outputs share, with a name, and may stage it: worth it when more than one output is written.
    ``prior_candidates`` adds bookings stored by earlier passes of a stream
    (with their seq) to the rating candidates.
    """
    if in_scope is None:
        in_scope = in_scope_messages(messages, labels)
    if checked is None:
        checked = extract_checked(mail.classify(in_scope))
    classified = mail.classify(in_scope.drop("plain_data").dropDuplicates(["message_id"]))
    valid = checked.where(F.col("reject_reason").isNull()).drop("reject_reason", "first_seq")
    flat = pages.booking_pages_flatten(booking_pages) if flat_pages is None else flat_pages
    coerced = bookings.booking_coerce(flat)
    new = quality.bookings_new(valid, flat)

    # Events for valid bookings lacking one, flagged against stored events and earlier ones of the run.
    stays = _stays_from_valid(valid)
    created = calendar.events_new(stays, events)
    flags = calendar.conflict_flags(created, calendar.usable_events(events), order_cols=("seq",))
    created = keep(created.join(flags, ["listing_id", "confirmation_code"]).withColumn(
        "summary", calendar.event_summary(F.col("name"), F.col("confirmation_code"), F.col("has_conflict"))
    ), "created-events")
    scan = calendar.calendar_scan(listings, calendars, events)
    documents = calendar.event_documents(calendar.events_render(created, listings), scan, listings)

    # Ratings from review notices; this run's new bookings rank above stored pages.
    reviews = ratings.review_mails(classified)
    candidates = ratings.stored_candidates(coerced).unionByName(
        new.where(F.col("name").isNotNull()).select(
            "listing_id",
            F.lit(None).cast("string").alias("page_id"),
            "confirmation_code",
            "name",
            F.lit(None).cast("timestamp").alias("created_time"),
            F.col("seq").alias("booking_seq"),
        )
    )
    if prior_candidates is not None:
        candidates = candidates.unionByName(prior_candidates)
    assignments, unmatched = ratings.ratings_attach(reviews, candidates)
    assignments = keep(assignments, "rating-assignments")
    new_ratings = assignments.where(F.col("page_id").isNull()).select(
        "confirmation_code", F.col("rating").alias("_rating")
    )

    stored = (
        new.join(created.select("confirmation_code", "has_conflict").withColumn("has_event", F.lit(True)),
                 "confirmation_code", "left")
        .join(new_ratings, "confirmation_code", "left")
        .select(
            *[c for c in INGEST_COLUMNS if c not in ("has_event", "has_conflict", "rating")],
            F.coalesce("has_event", F.lit(False)).alias("has_event"),
            F.coalesce("has_conflict", F.lit(False)).alias("has_conflict"),
            F.col("_rating").alias("rating"),
        )
        .select(*INGEST_COLUMNS)
    )

    triage = mail.mail_triage(classified, labels)
    processed = classified.where(F.col("class").isin("reservation", "review")).select(
        "message_id", F.array_remove("labelIds", mail.UNREAD).alias("labelIds")
    )
    return IngestOutputs(
        bookings=stored,
        checked=checked,
        pages=page_sink.booking_pages_write(new, run_ts),
        events=documents,
        ratings=assignments.where(F.col("page_id").isNotNull()),
        code_ratings=assignments.where(F.col("page_id").isNull()).select(
            "confirmation_code", "rating", "review_message_id", "review_seq"
        ),
        unmatched_reviews=unmatched,
        triage=triage,
        acknowledged=processed,
    )


def as_event_rows(documents: DataFrame, run_ts: str) -> DataFrame:
    """Event documents in the layout of the event table."""
    when = lambda side: F.struct(
        F.col(side)["dateTime"].alias("dateTime"), F.lit(None).cast("string").alias("date"), F.col(side)["timeZone"].alias("timeZone")
    ).alias(side)
    return documents.select(
        "id", "calendar_id", "listing_id", "summary", "location", "description", when("start"), when("end"),
        "reminders", "attendees", F.lit(run_ts).cast("timestamp").alias("updated"),
    )


def run_booking_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    run_ts: str,
    strict: bool = False,
) -> dict[str, int]:
    """Execute one mail-flow run and write its outputs below ``out_dir``.

    The extracted and checked mails are written once to a staging table and
    read back, cutting the lineage before the many steps that reuse them.
    Bookings and pages are appended; rejects go to a quarantine table. What
    earlier runs wrote below ``out_dir`` counts as stored and mail that they
    acknowledged as read, so that a repeated run adds nothing. Returns how many rows this run added to each table.
    """
    from stayflow.sources.tables import Tables

    t = Tables(spark, tables_dir)
    labels = t.mail_labels
    path = lambda name: os.path.join(out_dir, name)
    done = read_store(spark, path("acknowledged"), "message_id string, labelIds array<string>")
    messages = t.mail_messages.join(done, F.col("id") == F.col("message_id"), "left_anti")
    classified = mail.classify(in_scope_messages(messages, labels))
    staging = os.path.join(out_dir, "_staging", "checked")
    extract_checked(classified).write.mode("overwrite").parquet(staging)
    checked = spark.read.parquet(staging)
    if strict:
        quality.assert_no_rejects(checked)
    out = booking_ingest(
        messages,
        labels,
        t.booking_pages.unionByName(read_store(spark, path("booking_pages"), schemas.PAGES)),
        t.calendar_events.unionByName(read_store(spark, path("calendar_events"), schemas.CALENDAR_EVENTS)),
        t.calendars,
        t.listings,
        run_ts,
        checked=checked,
    )
    # Pages and events come last: they decide what is new.
    writes = {
        "bookings": (out.bookings, ["confirmation_code"]),
        "rejects": (out.checked.where(F.col("reject_reason").isNotNull()).select(
            "message_id", "listing_id", "seq", "confirmation_code", "reject_reason"
        ), ["message_id"]),
        "rating_assignments": (out.ratings, ["page_id", "review_message_id"]),
        "unmatched_reviews": (out.unmatched_reviews, out.unmatched_reviews.columns),
        "triage_labels": (out.triage, ["message_id"]),
        "calendar_events": (as_event_rows(out.events, run_ts), ["listing_id", "id"]),
        "booking_pages": (page_sink.as_page_rows(out.pages, run_ts), ["id"]),
    }
    counts = {name: append_new(spark, df, path(name), key) for name, (df, key) in writes.items()}
    # Acknowledge last, once everything above has been written.
    counts["acknowledged"] = append_new(spark, out.acknowledged, path("acknowledged"), ["message_id"])
    log.info("booking ingest counts: %s", counts)
    return counts


def blocked_sync(feeds: DataFrame, blocked_pages: DataFrame) -> DataFrame:
    """New short unavailability periods from all snapshots, not yet stored for the listing."""
    periods = blocked.blocked_periods(ical.ical_events(feeds))
    stored = blocked.stored_periods(pages.blocked_pages_flatten(blocked_pages))
    return blocked.blocked_new(periods, stored)


def run_blocked_sync(spark: SparkSession, tables_dir: str, out_dir: str, run_ts: str) -> dict[str, int]:
    """Append new blocked periods with the run's insert time; log fetched, blocked and inserted counts."""
    from stayflow.sources.tables import Tables

    t = Tables(spark, tables_dir)
    events = ical.ical_events(t.ical_feeds)
    periods = blocked.blocked_periods(events)
    path = os.path.join(out_dir, "blocked_pages")
    written = t.blocked_pages.unionByName(read_store(spark, path, schemas.PAGES))
    new = blocked.blocked_new(periods, blocked.stored_periods(pages.blocked_pages_flatten(written)))
    rows = page_sink.as_page_rows(blocked.blocked_pages_write(new, run_ts), run_ts)
    counts = {
        "fetched_events": events.count(),
        "blocked_events": periods.count(),
        "inserted_periods": append_new(spark, rows, path, ["id"]),
    }
    log.info("blocked sync counts: %s", counts)
    return counts
