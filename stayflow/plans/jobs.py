"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder holding the raw exports as ``<name>.parquet``.
The functions are lazy: they build the plan and leave execution (collect,
write) to the caller. Parameters that a scheduler would pass (the report
year, the run timestamp) have defaults here.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.dates import header_calendar_date
from stayflow.operators import analytics, blocked, bookings, calendar, cancellations, extract, mail, quality, ratings, reconcile, stays
from stayflow.plans import catchup, ingest
from stayflow.session import checkpoint_root, fresh_subdir, staged, use_utc
from stayflow.sinks import csv_files
from stayflow.sinks import pages as page_sink
from stayflow.sources import ical, pages
from stayflow.sources.tables import Tables, table_path
from stayflow.streaming import blocked_stream as blocked_streaming
from stayflow.streaming import booking_stream as booking_streaming

# Arrival year the dashboard reports on unless told otherwise.
REPORT_YEAR = 2024
# Insert time stamped on pages written by a run unless the scheduler passes one.
DEFAULT_RUN_TS = "2026-02-01 00:00:00"


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


# ---------------------------------------------------------------- mail


def mail_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages to sender, subject, header date, snippet and plain body."""
    t = _tables(spark, tables_dir)
    return mail.decode(t.mail_messages).select(
        "message_id", "listing_id", "seq", "sender", "subject", "header_date", "snippet", "body"
    )


def mail_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message classed reservation, review or none from its subject."""
    t = _tables(spark, tables_dir)
    decoded = mail.distinct_messages(t.mail_messages)
    return mail.classify(decoded).select("message_id", "class", "full_name", "rating")


def mail_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message body labelled fr, en or unknown."""
    t = _tables(spark, tables_dir)
    decoded = mail.decode_fields(mail.message_fields(t.mail_messages))
    return decoded.select("message_id", mail.language_column(F.col("body")).alias("language")).dropDuplicates(["message_id"])


def mail_sent_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original send date of each message."""
    t = _tables(spark, tables_dir)
    decoded = mail.decode(t.mail_messages)
    return decoded.select(
        "message_id", mail.sent_date_column(F.col("snippet"), F.col("header_date")).alias("mail_date")
    )


def labels_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label id per lower-cased label name."""
    t = _tables(spark, tables_dir)
    return mail.labels_resolve(t.mail_labels)


def mail_scan(spark: SparkSession, tables_dir: str, label: str = "reserved") -> DataFrame:
    """Messages carrying ``label`` and UNREAD."""
    t = _tables(spark, tables_dir)
    return mail.mail_scan(t.mail_messages, t.mail_labels, label)


def mail_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New labels of unread inbox mail after triage."""
    t = _tables(spark, tables_dir)
    classified = mail.classify(mail.distinct_messages(t.mail_messages))
    return mail.mail_triage(classified, t.mail_labels)


def mail_mark_read(spark: SparkSession, tables_dir: str, label: str = "reserved") -> DataFrame:
    """Labels of unread mail carrying ``label`` once UNREAD is removed."""
    t = _tables(spark, tables_dir)
    return mail.mark_read_by_label(t.mail_messages, t.mail_labels, label)


# ---------------------------------------------------------------- extraction


def _fields(t: Tables) -> DataFrame:
    return extract.extracted_fields(extract.match_rules(extract.reservation_mails(t.mail_messages)))


def booking_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival and departure weekday and date of each fr or en confirmation."""
    t = _tables(spark, tables_dir)
    return _fields(t).where(F.col("language").isin("fr", "en")).select(
        "message_id", "arrival_day_of_week", "arrival_date", "departure_day_of_week", "departure_date"
    ).dropDuplicates(["message_id"])


def booking_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guest name, party size, code and location of each fr or en confirmation."""
    t = _tables(spark, tables_dir)
    return _fields(t).where(F.col("language").isin("fr", "en")).select(
        "message_id", "name", "number_of_adults", "number_of_children", "confirmation_code", "city", "country"
    ).dropDuplicates(["message_id"])


def booking_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices, fees, taxes and payouts of each fr or en confirmation."""
    t = _tables(spark, tables_dir)
    return _fields(t).where(F.col("language").isin("fr", "en")).select(
        "message_id", "price_by_night", "number_of_nights", "total_nights_cost", "cleaning_fee",
        "guest_service_fee", "host_service_fee", "host_service_tax", "tourist_tax", "guest_payout",
        "host_payout",
    ).dropDuplicates(["message_id"])


def booking_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """21-field booking rows from every confirmation mail."""
    t = _tables(spark, tables_dir)
    return extract.booking_extract(t.mail_messages)


def yearless_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmations without a printed year, dated by their weekdays, and what that changes."""
    return extract.yearless_stays(_tables(spark, tables_dir).mail_messages)


def booking_missing_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules that found nothing, per confirmation mail."""
    t = _tables(spark, tables_dir)
    return extract.booking_missing_fields(t.mail_messages)


def booking_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing check per extracted booking."""
    t = _tables(spark, tables_dir)
    return quality.booking_quality(extract.booking_extract(t.mail_messages))


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes already seen at a lower seq among otherwise valid bookings."""
    t = _tables(spark, tables_dir)
    return quality.duplicate_codes(extract.booking_extract(t.mail_messages))


def bookings_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid extracted bookings not yet stored."""
    t = _tables(spark, tables_dir)
    valid = quality.valid_bookings(extract.booking_extract(t.mail_messages))
    stored = pages.booking_pages_flatten(t.booking_pages)
    return quality.bookings_new(valid, stored).select(*extract.EXTRACT_COLUMNS)


def mail_rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected confirmation mails per listing and reason."""
    t = _tables(spark, tables_dir)
    return quality.rejects_by_reason(extract.booking_extract(t.mail_messages))


BACKFILL_COLUMNS = [
    "listing_id", "seq", "confirmation_code", "name", "arrival_date", "departure_date",
    "number_of_nights", "host_payout", "guest_payout", "message_id", "mail_date",
    "number_of_adults", "number_of_children", "country", "city", "price_by_night",
    "total_nights_cost",
]


def booking_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking table rebuilt from every confirmation in the archive, one row per code."""
    t = _tables(spark, tables_dir)
    return quality.valid_bookings(extract.booking_extract(t.mail_messages)).select(*BACKFILL_COLUMNS)


# ---------------------------------------------------------------- stored bookings


def booking_pages_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored booking pages, one column per property."""
    t = _tables(spark, tables_dir)
    return pages.booking_pages_flatten(t.booking_pages)


def _coerced(t: Tables) -> DataFrame:
    return bookings.booking_coerce(pages.booking_pages_flatten(t.booking_pages))


def booking_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed live stored bookings."""
    return _coerced(_tables(spark, tables_dir))


def bookings_in_year(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Stored bookings arriving in ``year``."""
    t = _tables(spark, tables_dir)
    return bookings.bookings_in_year(_coerced(t), year).select("page_id", "listing_id", "arrival_date")


def arrival_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct arrival years for the year selector."""
    return analytics.arrival_years(_coerced(_tables(spark, tables_dir)))


def payout_by_nights(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Mean payouts per stay length in ``year``."""
    t = _tables(spark, tables_dir)
    return analytics.payout_by_nights(bookings.bookings_in_year(_coerced(t), year))


def payout_by_nights_long(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Mean payouts per stay length in ``year``, two typed rows per length."""
    return analytics.payout_by_nights_long(payout_by_nights(spark, tables_dir, year))


def price_by_month(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Nightly-price box statistics per arrival month of ``year``."""
    t = _tables(spark, tables_dir)
    return analytics.price_by_month(bookings.bookings_in_year(_coerced(t), year))


def nights_by_month(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Stay-length box statistics per arrival month name of ``year``."""
    t = _tables(spark, tables_dir)
    return analytics.nights_by_month(bookings.bookings_in_year(_coerced(t), year))


def price_by_month_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of nightly price per month."""
    return analytics.price_by_month_approx(_coerced(_tables(spark, tables_dir)))


def guest_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, guests, nights and payout per country and city."""
    return analytics.guest_origins(_coerced(_tables(spark, tables_dir)))


def guest_origins_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct guests per country."""
    return analytics.guest_origins_approx(_coerced(_tables(spark, tables_dir)))


def booking_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings, nights and mean price per calendar month of arrival."""
    return analytics.booking_seasons(_coerced(_tables(spark, tables_dir)))


def repeat_guests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit numbers of returning guests."""
    return analytics.repeat_guests(_coerced(_tables(spark, tables_dir)))


def payout_identity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings breaking a payout identity."""
    return analytics.payout_identity_check(_coerced(_tables(spark, tables_dir)))


def blocked_pages_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored blocked-period pages flattened."""
    t = _tables(spark, tables_dir)
    return pages.blocked_pages_flatten(t.blocked_pages)


def blocked_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked days per listing and start month of stored periods."""
    t = _tables(spark, tables_dir)
    return blocked.blocked_by_month(pages.blocked_pages_flatten(t.blocked_pages))


# ---------------------------------------------------------------- feeds


def ical_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event of every distinct feed snapshot."""
    return ical.ical_events(_tables(spark, tables_dir).ical_feeds)


def blocked_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events that are unavailability blocks of at most seven days."""
    return blocked.blocked_periods(ical.ical_events(_tables(spark, tables_dir).ical_feeds))


def blocked_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked periods not yet stored, each once."""
    t = _tables(spark, tables_dir)
    return ingest.blocked_sync(t.ical_feeds, t.blocked_pages)


def blocked_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods a feed sync stores: new short blocks from all snapshots."""
    t = _tables(spark, tables_dir)
    return ingest.blocked_sync(t.ical_feeds, t.blocked_pages)


def blocked_pages_write(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Page-store rows for new blocked periods."""
    return blocked.blocked_pages_write(blocked_new(spark, tables_dir), run_ts)


def blocked_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked periods of feeds and store, with when they were last seen and when lifted."""
    t = _tables(spark, tables_dir)
    return blocked.blocked_refresh(t.ical_feeds, ical.ical_events(t.ical_feeds), dated_blocked_pages(t.blocked_pages)).drop("name")


def dated_blocked_pages(stored: DataFrame) -> DataFrame:
    """Flattened blocked-period pages with the time at which each was stored."""
    return pages.blocked_pages_flatten(stored).join(stored.select(F.col("id").alias("page_id"), "created_time"), "page_id")


def occupancy_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked, blocked and free nights per listing and month."""
    t = _tables(spark, tables_dir)
    stays = calendar.sync_bookings(_coerced(t))
    return blocked.occupancy_by_month(stays, pages.blocked_pages_flatten(t.blocked_pages))


# ---------------------------------------------------------------- calendar


def _stays(t: Tables) -> DataFrame:
    return calendar.stay_intervals(calendar.sync_bookings(_coerced(t)))


def calendar_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's booking calendar, event count and distinct summaries."""
    t = _tables(spark, tables_dir)
    return calendar.calendar_scan(t.listings, t.calendars, t.calendar_events)


def stay_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bookings as calendar intervals with display defaults."""
    return _stays(_tables(spark, tables_dir)).drop("created_time", "page_id")


def events_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays whose code appears in no event summary of their listing."""
    t = _tables(spark, tables_dir)
    return calendar.events_new(_stays(t), t.calendar_events).select("listing_id", "confirmation_code")


def stay_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conflict flag of each stay needing an event."""
    t = _tables(spark, tables_dir)
    fresh = calendar.events_new(_stays(t), t.calendar_events)
    return calendar.conflict_flags(fresh, calendar.usable_events(t.calendar_events))


def _calendar_sync(t: Tables) -> DataFrame:
    return calendar.calendar_sync(_coerced(t), t.calendar_events)


def calendar_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events to create for stored bookings lacking one."""
    t = _tables(spark, tables_dir)
    return _calendar_sync(t).select(
        "listing_id", "confirmation_code", "summary", "start_time", "end_time", "has_conflict"
    )


def events_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, description, reminders and attendees of each event to create."""
    t = _tables(spark, tables_dir)
    return calendar.events_render(_calendar_sync(t), t.listings).select(
        "confirmation_code", "summary", "description", "use_default", "reminders", "attendees"
    )


def events_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event documents for the event store."""
    t = _tables(spark, tables_dir)
    rendered = calendar.events_render(_calendar_sync(t), t.listings)
    scan = calendar.calendar_scan(t.listings, t.calendars, t.calendar_events)
    return calendar.event_documents(rendered, scan, t.listings)


def events_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events within a day of each stay's arrival and departure."""
    t = _tables(spark, tables_dir)
    nearby = calendar.events_nearby(_stays(t), calendar.usable_events(t.calendar_events))
    return nearby.select("confirmation_code", "probe", "side", "event_id", "event_start", "rank")


def crowded_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day windows around stays holding more than two events."""
    t = _tables(spark, tables_dir)
    return calendar.crowded_windows(calendar.events_nearby(_stays(t), calendar.usable_events(t.calendar_events)))


def stay_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct events near each stay that needs an event."""
    t = _tables(spark, tables_dir)
    fresh = calendar.events_new(_stays(t), t.calendar_events)
    return calendar.stay_neighbours(calendar.events_nearby(fresh, calendar.usable_events(t.calendar_events)))


def events_purge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after deleting booking-style summaries."""
    return calendar.events_purge(_tables(spark, tables_dir).calendar_events)


def event_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of overlapping or touching events per listing."""
    t = _tables(spark, tables_dir)
    return calendar.event_overlap_pairs(calendar.usable_events(t.calendar_events))


def events_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking events whose code matches no live stored booking."""
    t = _tables(spark, tables_dir)
    return calendar.events_orphans(t.calendar_events, pages.booking_pages_flatten(t.booking_pages))


# ---------------------------------------------------------------- ratings and current bookings


def _all_reviews(t: Tables) -> DataFrame:
    return ratings.review_mails(mail.classify(mail.distinct_messages(t.mail_messages)))


def _assignments(t: Tables) -> tuple[DataFrame, DataFrame]:
    return ratings.ratings_attach(_all_reviews(t), ratings.stored_candidates(_coerced(t)))


def ratings_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating assignments of review notices to stored bookings."""
    assignments, _ = _assignments(_tables(spark, tables_dir))
    return assignments.select("page_id", "confirmation_code", "rating", "review_message_id")


def review_ratings_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings set by unread review notices."""
    t = _tables(spark, tables_dir)
    review_label = mail.label_id(t.mail_labels, "review")
    unread = mail.distinct_messages(t.mail_messages).where(
        mail.has_label(F.lit(mail.UNREAD)) & (mail.has_label(F.lit(mail.INBOX)) | mail.has_label(review_label))
    )
    reviews = ratings.review_mails(mail.classify(unread))
    assignments, _ = ratings.ratings_attach(reviews, ratings.stored_candidates(_coerced(t)))
    return assignments.select("page_id", "confirmation_code", "rating")


def _current(t: Tables) -> DataFrame:
    assignments, _ = _assignments(t)
    return bookings.bookings_current(_coerced(t), assignments)


def bookings_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One live booking per code with rating assignments merged in."""
    return _current(_tables(spark, tables_dir))


def listing_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-listing bookings, nights, payout, ratings and returning guests."""
    t = _tables(spark, tables_dir)
    return analytics.listing_performance(_current(t), analytics.repeat_guests(_coerced(t)))


# ---------------------------------------------------------------- whole flows


def _ingest(t: Tables, run_ts: str = DEFAULT_RUN_TS) -> ingest.IngestOutputs:
    # The checked extraction and the stored pages feed many branches of the flow; staged,
    # they are computed once and leave later plans small.
    classified = mail.classify(ingest.in_scope_messages(t.mail_messages, t.mail_labels))
    checked = staged(ingest.extract_checked(classified), "checked")
    return ingest.booking_ingest(
        t.mail_messages, t.mail_labels, t.booking_pages, t.calendar_events, t.calendars, t.listings, run_ts,
        checked=checked, flat_pages=staged(pages.booking_pages_flatten(t.booking_pages), "stored-pages"),
    )


def booking_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings one run of the mail flow stores, with event, conflict and rating."""
    return _ingest(_tables(spark, tables_dir)).bookings


def booking_pages_write(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Page-store rows for new valid bookings."""
    t = _tables(spark, tables_dir)
    valid = quality.valid_bookings(extract.booking_extract(t.mail_messages))
    new = quality.bookings_new(valid, pages.booking_pages_flatten(t.booking_pages))
    return page_sink.booking_pages_write(new, run_ts)


def dashboard_refresh(spark: SparkSession, tables_dir: str, year: int | None = REPORT_YEAR) -> DataFrame:
    """Payout by stay length for the dashboard's year (the other summaries are written by the run)."""
    return payout_by_nights_long(spark, tables_dir, year)


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one run sees and does, as a single row of counts."""
    t = _tables(spark, tables_dir)
    classified = mail.classify(mail.distinct_messages(t.mail_messages))
    triage = mail.mail_triage(classified, t.mail_labels)
    out = _ingest(t)
    scope_rejects = out.checked.where(F.col("reject_reason").isNotNull())
    rated = review_ratings_sync(spark, tables_dir)
    periods = blocked_periods(spark, tables_dir)
    inserted = blocked_sync(spark, tables_dir)

    def count_of(df: DataFrame):
        return df.select(F.count(F.lit(1))).scalar()

    return triage.agg(
        F.count("*").alias("unread_mails"),
        F.count_if(F.col("class") == "none").alias("trashed_mails"),
        F.count_if(F.col("class") == "reservation").alias("reservation_mails"),
        F.count_if(F.col("class") == "review").alias("review_mails"),
    ).select(
        "*",
        count_of(scope_rejects).alias("rejected_mails"),
        count_of(out.bookings).alias("stored_bookings"),
        count_of(rated).alias("rated_bookings"),
        count_of(periods).alias("blocked_events"),
        count_of(inserted).alias("inserted_periods"),
    )


# ---------------------------------------------------------------- streams


def blocked_stream(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the feed stream over every snapshot file and return the periods it stored.

    Stores and checkpoint live in a fresh folder under ``spark.checkpoint.dir``.
    """
    t = _tables(spark, tables_dir)
    root = fresh_subdir(checkpoint_root(spark), "blocked-stream")
    blocked_streaming.run_blocked_stream(
        spark, table_path(tables_dir, "ical_feeds"), t.blocked_pages,
        os.path.join(root, "store"), os.path.join(root, "checkpoint"), run_ts, max_files_per_trigger=None,
    )
    return blocked_streaming.stored_stream_periods(spark, os.path.join(root, "store"))


def booking_stream(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """Run the mail stream over every message file and return the bookings it stored.

    Stores and checkpoint live in a fresh folder under ``spark.checkpoint.dir``.
    """
    t = _tables(spark, tables_dir)
    root = fresh_subdir(checkpoint_root(spark), "booking-stream")
    booking_streaming.run_booking_stream(
        spark, table_path(tables_dir, "mail_messages"), t.mail_labels, t.booking_pages,
        t.calendar_events, t.calendars, t.listings,
        os.path.join(root, "store"), os.path.join(root, "checkpoint"), run_ts, max_files_per_trigger=None,
    )
    return booking_streaming.stored_stream_bookings(spark, os.path.join(root, "store"))


# ---------------------------------------------------------------- upkeep and reports


def store_catchup(spark: SparkSession, tables_dir: str, run_ts: str = DEFAULT_RUN_TS, store_dir: str | None = None) -> DataFrame:
    """Run an archive's yearly exports one after the other over a growing store; one row for each run."""
    t = _tables(spark, tables_dir)
    return catchup.catch_up(spark, t, store_dir or fresh_subdir(checkpoint_root(spark), "catchup"), run_ts)


def csv_snapshot(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save stored bookings and blocked periods as CSV files and return the bookings read back."""
    t = _tables(spark, tables_dir)
    out = out_dir or fresh_subdir(checkpoint_root(spark), "csv")
    csv_files.write_bookings(_coerced(t), os.path.join(out, "bookings"))
    csv_files.write_blocked_periods(pages.blocked_pages_flatten(t.blocked_pages), os.path.join(out, "blocked_periods"))
    return csv_files.read_bookings(spark, os.path.join(out, "bookings"))


def feed_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays on which each listing's latest feed and the stored bookings disagree."""
    t = _tables(spark, tables_dir)
    return reconcile.feed_reconcile(t.ical_feeds, _coerced(t))


def cancellations_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages archived and events deleted for each cancelled code."""
    t = _tables(spark, tables_dir)
    notices = cancellations.cancellation_notices(t.mail_messages)
    return cancellations.cancellation_counts(notices, pages.booking_pages_flatten(t.booking_pages), t.calendar_events)


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host payout and tourist tax earned by the nights of each month, per listing."""
    return stays.revenue_by_month(calendar.sync_bookings(_coerced(_tables(spark, tables_dir))))


def booking_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nights booked per listing and month at set lead times, against a year earlier."""
    return stays.booking_pace(calendar.sync_bookings(_coerced(_tables(spark, tables_dir))))


def cleaning_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departure days of each listing with the next arrival, without personal details."""
    return stays.cleaning_schedule(calendar.sync_bookings(_coerced(_tables(spark, tables_dir))))


def listing_occupancy_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked, blocked and free nights per listing and year."""
    return blocked.listing_occupancy_rollup(occupancy_by_month(spark, tables_dir))


def review_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between departures and their review notices, per listing."""
    t = _tables(spark, tables_dir)
    fields = mail.classify(mail.message_fields(t.mail_messages).drop("plain_data").dropDuplicates(["message_id"])).where("class = 'review'")
    sent = mail.sent_date_column(F.col("snippet"), header_calendar_date(F.col("date_header")))
    reviews = fields.select("listing_id", "full_name", F.coalesce(sent, F.to_date("received_at")).alias("notice_date"))
    columns = ["listing_id", "confirmation_code", "name", "departure_date"]
    stored = bookings.latest_per_code(_coerced(t).where("confirmation_code IS NOT NULL")).select(*columns)
    new = quality.bookings_new(quality.valid_bookings(extract.booking_extract(t.mail_messages)), pages.booking_pages_flatten(t.booking_pages))
    return ratings.response_times(ratings.reviewed_stays(reviews, stored.union(new.select(*columns))))
