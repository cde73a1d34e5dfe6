"""Calendar operators: stays as intervals, conflict flags, nearby events, event documents.

Intervals are closed: a stay ending on the day another starts (same-day
turnover) conflicts. Overlaps are found with a bucketed equi-join on
(listing, week) and substring lookups with a gram equi-join, so no step
falls back to a nested-loop join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.dates import iso_instant
from stayflow.functions.text import ustrip
from stayflow.operators.bookings import latest_per_code
from stayflow.operators.joins import DAY_SECONDS, WEEK_SECONDS, interval_join, substring_join

CONFLICT_PREFIX = "[CONFLICT] "
# Event description wording, English then Chinese, with the conflict warnings.
DESCRIPTION_EN = "Reservation by {name} from {country}. Adults: {adults}, Children: {children}"
WARNING_EN = "\n⚠️ WARNING: This reservation conflicts with another booking!"
SEPARATOR = "\n----\n"
DESCRIPTION_CN = "{name} 的预订，来自 {country}。成人: {adults}，儿童: {children}"
WARNING_CN = "\n⚠️ 警告：此预订与其他预订冲突！"
# Reminder overrides in minutes: three days ahead (conflicts only), one day, ten minutes.
CONFLICT_REMINDER = ("email", 4320)
REMINDERS = (("email", 1440), ("popup", 10))


def usable_events(events: DataFrame) -> DataFrame:
    """Distinct stored events with an id and parseable start and end date-times (UTC)."""
    return (
        events.where(F.col("id").isNotNull())
        .select(
            "listing_id",
            F.col("id").alias("event_id"),
            iso_instant(F.col("start.dateTime")).alias("event_start"),
            iso_instant(F.col("end.dateTime")).alias("event_end"),
        )
        .where(F.col("event_start").isNotNull() & F.col("event_end").isNotNull())
        .distinct()
    )


def sync_bookings(coerced: DataFrame) -> DataFrame:
    """Bookings a calendar sync considers: live, both dates, a non-blank code, latest page per code."""
    rows = coerced.where(
        F.col("arrival_date").isNotNull()
        & F.col("departure_date").isNotNull()
        & F.col("confirmation_code").isNotNull()
        & (ustrip(F.col("confirmation_code")) != "")
    )
    return latest_per_code(rows)


def stay_intervals(bookings: DataFrame) -> DataFrame:
    """Stays as [arrival 00:00 UTC, departure 00:00 UTC] with display defaults."""
    return bookings.select(
        "listing_id",
        "confirmation_code",
        F.coalesce("name", F.lit("Unknown")).alias("name"),
        F.coalesce("number_of_adults", F.lit(1)).alias("number_of_adults"),
        F.coalesce("number_of_children", F.lit(0)).alias("number_of_children"),
        F.coalesce("country", F.lit("France")).alias("country"),
        F.col("arrival_date").cast("timestamp").alias("start_time"),
        F.col("departure_date").cast("timestamp").alias("end_time"),
        "created_time",
        "page_id",
    )


def code_in_summaries(stays: DataFrame, events: DataFrame) -> DataFrame:
    """(listing_id, confirmation_code) of stays whose code occurs in an event summary of the listing."""
    summaries = events.where(F.col("summary").isNotNull()).select("listing_id", "summary").distinct()
    codes = stays.select("listing_id", "confirmation_code").distinct()
    pairs = substring_join(summaries, "summary", codes, "confirmation_code", ["listing_id"], anchor=10)
    return pairs.select("listing_id", "confirmation_code").distinct()


def events_new(stays: DataFrame, events: DataFrame) -> DataFrame:
    """Stays whose code appears in no event summary of their listing."""
    return stays.join(code_in_summaries(stays, events), ["listing_id", "confirmation_code"], "left_anti")


def _closed_overlap(a_start: str, a_end: str, b_start: str, b_end: str) -> Column:
    return (F.col(a_start) <= F.col(b_end)) & (F.col(b_start) <= F.col(a_end))


def conflict_flags(stays: DataFrame, usable: DataFrame, order_cols=("created_time", "page_id")) -> DataFrame:
    """``has_conflict`` per stay: it meets a usable event or an earlier stay of the same listing.

    Earlier means lower ``order_cols``. Only the later stay of a pair is flagged.
    Spans are compared, each once, with the lowest order of their stays: a
    busy listing has many stays and events of the same dates.
    """
    span = ["listing_id", "start_time", "end_time"]
    slim = stays.select(*span, "confirmation_code", F.struct(*order_cols).alias("_order"))
    others = usable.select(
        "listing_id", F.col("event_start").alias("_other_start"), F.col("event_end").alias("_other_end"), F.lit(True).alias("_event")
    ).unionByName(
        slim.select("listing_id", F.col("start_time").alias("_other_start"), F.col("end_time").alias("_other_end"), "_order"),
        allowMissingColumns=True,
    )
    met = interval_join(
        slim.select(*span).distinct(),
        others.groupBy("listing_id", "_other_start", "_other_end").agg(F.max("_event").alias("_event"), F.min("_order").alias("_first")),
        ["listing_id"],
        ("start_time", "end_time"),
        ("_other_start", "_other_end"),
        _closed_overlap("start_time", "end_time", "_other_start", "_other_end"),
        WEEK_SECONDS,
    ).groupBy(*span).agg(F.max("_event").alias("_event"), F.min("_first").alias("_first"))
    conflict = F.coalesce("_event", F.col("_first") < F.col("_order"), F.lit(False))
    return slim.join(met, span, "left").groupBy("listing_id", "confirmation_code").agg(F.max(conflict).alias("has_conflict"))


def event_summary(name: Column, code: Column, conflict: Column) -> Column:
    title = F.concat(F.coalesce(name, F.lit("Unknown")), F.lit(" - "), code)
    return F.when(conflict, F.concat(F.lit(CONFLICT_PREFIX), title)).otherwise(title)


def _fill(template: str, **parts: Column) -> Column:
    """Render a ``{placeholder}`` template with column values."""
    pieces: list[Column] = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        key, rest = tail.split("}", 1)
        if head:
            pieces.append(F.lit(head))
        pieces.append(parts[key].cast("string"))
    if rest:
        pieces.append(F.lit(rest))
    return F.concat(*pieces)


def event_description(name: Column, country: Column, adults: Column, children: Column, conflict: Column) -> Column:
    parts = dict(name=name, country=country, adults=adults, children=children)
    english = _fill(DESCRIPTION_EN, **parts)
    chinese = _fill(DESCRIPTION_CN, **parts)
    return F.concat(
        english,
        F.when(conflict, F.lit(WARNING_EN)).otherwise(F.lit("")),
        F.lit(SEPARATOR),
        chinese,
        F.when(conflict, F.lit(WARNING_CN)).otherwise(F.lit("")),
    )


def _reminder(method: str, minutes: int) -> Column:
    return F.struct(F.lit(method).alias("method"), F.lit(minutes).cast("int").alias("minutes"))


def event_reminders(conflict: Column) -> Column:
    base = [_reminder(m, n) for m, n in REMINDERS]
    return F.when(conflict, F.array(_reminder(*CONFLICT_REMINDER), *base)).otherwise(F.array(*base))


def attendee_list(attendees: Column) -> Column:
    """Comma list to array: items trimmed, blanks dropped, order and repeats kept."""
    items = F.transform(F.split(attendees, ","), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))
    return F.when(attendees.isNotNull(), F.filter(items, lambda x: x != ""))


def calendar_sync(coerced: DataFrame, events: DataFrame) -> DataFrame:
    """Events to create for stored bookings lacking one, with conflict flags.

    Returns one row per created event with the stay's display fields, so the
    rendering and document steps need no further join.
    """
    stays = stay_intervals(sync_bookings(coerced))
    fresh = events_new(stays, events)
    flags = conflict_flags(fresh, usable_events(events))
    created = fresh.join(flags, ["listing_id", "confirmation_code"])
    return created.withColumn(
        "summary", event_summary(F.col("name"), F.col("confirmation_code"), F.col("has_conflict"))
    )


def events_render(created: DataFrame, listings: DataFrame) -> DataFrame:
    """Title, bilingual description, reminders and attendees of each created event."""
    conflict = F.col("has_conflict")
    return created.join(listings.select("listing_id", "attendees"), "listing_id", "left").select(
        "listing_id",
        "confirmation_code",
        "summary",
        event_description(
            F.col("name"), F.col("country"), F.col("number_of_adults"), F.col("number_of_children"), conflict
        ).alias("description"),
        F.lit(False).alias("use_default"),
        event_reminders(conflict).alias("reminders"),
        attendee_list(F.col("attendees")).alias("attendees"),
        "start_time",
        "end_time",
        "has_conflict",
    )


def calendar_scan(listings: DataFrame, calendars: DataFrame, events: DataFrame) -> DataFrame:
    """Each listing's booking calendar (exact name, lowest list position), its events and summaries."""
    chosen = (
        listings.select("listing_id", "calendar_name")
        .join(calendars.select("listing_id", "id", "summary", "list_pos"), "listing_id")
        .where(F.col("summary") == F.col("calendar_name"))
        .groupBy("listing_id")
        .agg(F.min_by("id", "list_pos").alias("calendar_id"))
    )
    distinct_events = events.distinct()
    counts = distinct_events.groupBy("calendar_id").agg(F.count("*").alias("n_events"))
    summaries = (
        distinct_events.where(F.col("summary").isNotNull())
        .select("calendar_id", "summary")
        .distinct()
        .groupBy("calendar_id")
        .agg(F.array_sort(F.collect_list("summary")).alias("summaries"))
    )
    return (
        listings.select("listing_id")
        .join(chosen, "listing_id", "left")
        .join(counts, "calendar_id", "left")
        .join(summaries, "calendar_id", "left")
        .select(
            "listing_id",
            "calendar_id",
            F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
            F.when(F.col("calendar_id").isNull(), F.lit(None))
            .otherwise(F.coalesce("summaries", F.array().cast("array<string>")))
            .alias("summaries"),
        )
    )


def event_documents(rendered: DataFrame, scan: DataFrame, listings: DataFrame) -> DataFrame:
    """Nested event documents ready for the event store, in each listing's booking calendar."""

    def when_(ts: str) -> Column:
        return F.struct(
            F.date_format(F.col(ts), "yyyy-MM-dd'T'HH:mm:ss").alias("dateTime"),
            F.lit("UTC").alias("timeZone"),
        )

    return (
        rendered.join(scan.select("listing_id", "calendar_id"), "listing_id", "left")
        .join(listings.select("listing_id", "location"), "listing_id", "left")
        .select(
            F.col("confirmation_code").alias("id"),
            "calendar_id",
            "listing_id",
            "summary",
            "location",
            "description",
            when_("start_time").alias("start"),
            when_("end_time").alias("end"),
            F.struct(F.col("use_default").alias("useDefault"), F.col("reminders").alias("overrides")).alias(
                "reminders"
            ),
            F.transform("attendees", lambda a: F.struct(a.alias("email"))).alias("attendees"),
        )
    )


def events_nearby(stays: DataFrame, usable: DataFrame) -> DataFrame:
    """Events within a day before and after each stay's arrival and departure, ranked by start.

    A window [ws, we] holds an event when event end > ws and event start < we.
    """
    probes = stays.select(
        "listing_id",
        "confirmation_code",
        F.explode(
            F.array(
                F.struct(F.lit("arrival").alias("probe"), F.col("start_time").alias("t")),
                F.struct(F.lit("departure").alias("probe"), F.col("end_time").alias("t")),
            )
        ).alias("p"),
    ).select("listing_id", "confirmation_code", "p.probe", "p.t")
    one_day = F.expr("INTERVAL 1 DAY")
    windows = probes.select(
        "listing_id",
        "confirmation_code",
        "probe",
        F.explode(
            F.array(
                F.struct(F.lit("past").alias("side"), (F.col("t") - one_day).alias("ws"), F.col("t").alias("we")),
                F.struct(F.lit("future").alias("side"), F.col("t").alias("ws"), (F.col("t") + one_day).alias("we")),
            )
        ).alias("w"),
    ).select("listing_id", "confirmation_code", "probe", "w.side", "w.ws", "w.we")
    hits = interval_join(
        windows,
        usable,
        ["listing_id"],
        ("ws", "we"),
        ("event_start", "event_end"),
        (F.col("event_end") > F.col("ws")) & (F.col("event_start") < F.col("we")),
        DAY_SECONDS,
    )
    by_window = Window.partitionBy("confirmation_code", "probe", "side").orderBy("event_start", "event_id")
    return hits.select(
        "listing_id",
        "confirmation_code",
        "probe",
        "side",
        "event_id",
        "event_start",
        F.row_number().over(by_window).alias("rank"),
    )


def crowded_windows(nearby: DataFrame, limit: int = 2) -> DataFrame:
    """One-day windows holding more than ``limit`` events."""
    return (
        nearby.groupBy("confirmation_code", "probe", "side")
        .agg(F.count("*").alias("n_events"))
        .where(F.col("n_events") > limit)
    )


def stay_neighbours(nearby: DataFrame) -> DataFrame:
    """Distinct events found near each stay, over both probes and sides."""
    return nearby.where(F.col("event_id").isNotNull()).select("confirmation_code", "event_id").distinct()


EVENT_COLUMNS = ["id", "calendar_id", "listing_id", "summary"]


def events_purge(events: DataFrame) -> DataFrame:
    """Distinct events left after deleting every summary containing space-hyphen-space."""
    kept = events.distinct().where(~F.coalesce(F.col("summary"), F.lit("")).contains(" - "))
    return kept.select(*EVENT_COLUMNS)


def events_delete(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Keys of the events left after deleting those whose summary contains one of its listing's codes."""
    return events_left(events, codes).select(*EVENT_COLUMNS)


def events_left(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Whole distinct events whose summary contains none of its listing's codes; a null summary has none."""
    distinct_events = events.distinct()
    wanted = codes.select("listing_id", "confirmation_code").where(
        F.col("confirmation_code").isNotNull() & (ustrip(F.col("confirmation_code")) != "")
    ).distinct()
    summaries = distinct_events.select(
        "listing_id", F.coalesce(F.col("summary"), F.lit("")).alias("summary")
    ).distinct()
    doomed = substring_join(summaries, "summary", wanted, "confirmation_code", ["listing_id"], anchor=10).select(
        "listing_id", "summary"
    ).distinct()
    return (
        distinct_events.withColumn("_summary", F.coalesce(F.col("summary"), F.lit("")))
        .join(
            doomed.withColumnRenamed("summary", "_summary"),
            ["listing_id", "_summary"],
            "left_anti",
        )
        .select(*events.columns)
    )


def event_overlap_pairs(usable: DataFrame) -> DataFrame:
    """Pairs of distinct usable events on one listing whose closed time ranges meet."""
    a = usable.select(
        "listing_id", F.col("event_id").alias("event_a"),
        F.col("event_start").alias("a_start"), F.col("event_end").alias("a_end"),
    )
    b = usable.select(
        "listing_id", F.col("event_id").alias("event_b"),
        F.col("event_start").alias("b_start"), F.col("event_end").alias("b_end"),
    )
    pairs = interval_join(
        a, b, ["listing_id"], ("a_start", "a_end"), ("b_start", "b_end"),
        _closed_overlap("a_start", "a_end", "b_start", "b_end") & (F.col("event_a") < F.col("event_b")),
        WEEK_SECONDS,
    )
    return pairs.select("listing_id", "event_a", "event_b").distinct()


# A booking event's summary ends with " - " and a 10-character ASCII code.
BOOKING_EVENT_TAIL = r" - ([A-Za-z0-9]{10})\z"


def events_orphans(events: DataFrame, flattened_pages: DataFrame) -> DataFrame:
    """Booking events whose code is on no live stored page of the listing."""
    booking_events = (
        events.where(F.col("id").isNotNull() & F.col("summary").rlike(BOOKING_EVENT_TAIL))
        .select(
            "listing_id",
            F.col("id").alias("event_id"),
            F.regexp_extract("summary", BOOKING_EVENT_TAIL, 1).alias("confirmation_code"),
        )
        .distinct()
    )
    live = flattened_pages.where(~F.col("archived")).select("listing_id", "confirmation_code").distinct()
    return booking_events.join(live, ["listing_id", "confirmation_code"], "left_anti").select(
        "listing_id", "event_id", "confirmation_code"
    )
