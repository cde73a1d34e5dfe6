import datetime

from stayflow import schemas
from stayflow.operators import calendar

D = datetime.date


def stays_df(spark, rows):
    df = spark.createDataFrame(
        rows, "listing_id bigint, confirmation_code string, arrival_date date, departure_date date, created_time timestamp, page_id string"
    )
    return df.selectExpr(
        "listing_id", "confirmation_code", "'Ann' AS name", "2 AS number_of_adults", "CAST(NULL AS INT) AS number_of_children",
        "CAST(NULL AS STRING) AS country", "arrival_date", "departure_date", "created_time", "page_id",
    )


def event(eid, listing, start, end, summary="x"):
    t = lambda v: {"dateTime": v, "date": None, "timeZone": None}
    return (eid, "cal", listing, summary, None, None, t(start), t(end), {"useDefault": True, "overrides": []}, None,
            datetime.datetime(2024, 1, 1))


def test_conflicts_closed_intervals_and_order(spark):
    ts = datetime.datetime
    stays = calendar.stay_intervals(stays_df(spark, [
        (1, "A", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 1), "p1"),
        (1, "B", D(2024, 5, 5), D(2024, 5, 8), ts(2024, 1, 2), "p2"),   # same-day turnover with A
        (1, "C", D(2024, 6, 1), D(2024, 6, 30), ts(2024, 1, 3), "p3"),  # contains a short event
        (2, "D", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 4), "p4"),   # other listing
        (1, "E", D(2024, 7, 1), D(2024, 7, 3), ts(2024, 1, 5), "p5"),
    ]))
    events = spark.createDataFrame([
        event("e1", 1, "2024-06-10T10:00:00+02:00", "2024-06-10T12:00:00Z"),
        event(None, 1, "2024-07-01T10:00:00", "2024-07-02T10:00:00"),
        event("e3", 1, "garbage", "2024-07-02T10:00:00"),
    ], schemas.CALENDAR_EVENTS)
    flags = {r.confirmation_code: r.has_conflict for r in calendar.conflict_flags(stays, calendar.usable_events(events)).collect()}
    assert flags == {"A": False, "B": True, "C": True, "D": False, "E": False}


def test_render_texts_and_attendees(spark):
    ts = datetime.datetime
    stays = calendar.stay_intervals(stays_df(spark, [(1, "HM00000001", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 1), "p1")]))
    created = stays.selectExpr("*", "true AS has_conflict", "'[CONFLICT] Ann - HM00000001' AS summary")
    listings = spark.createDataFrame(
        [(1, "cal", "1 rue X", "  a@x.example ,, b@x.example  ,a@x.example", "u", "h", D(2020, 1, 1))], schemas.LISTINGS
    )
    r = calendar.events_render(created, listings).collect()[0]
    assert r.description == (
        "Reservation by Ann from France. Adults: 2, Children: 0"
        "\n⚠️ WARNING: This reservation conflicts with another booking!"
        "\n----\nAnn 的预订，来自 France。成人: 2，儿童: 0\n⚠️ 警告：此预订与其他预订冲突！"
    )
    assert [(x.method, x.minutes) for x in r.reminders] == [("email", 4320), ("email", 1440), ("popup", 10)]
    assert r.attendees == ["a@x.example", "b@x.example", "a@x.example"]


def test_events_new_substring_and_blank_codes(spark):
    ts = datetime.datetime
    stays = calendar.stay_intervals(stays_df(spark, [
        (1, "HM00000001", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 1), "p1"),
        (1, "HM00000002", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 1), "p2"),
        (2, "HM00000001", D(2024, 5, 1), D(2024, 5, 5), ts(2024, 1, 1), "p3"),
    ]))
    events = spark.createDataFrame([
        event("e1", 1, "2024-01-01T00:00:00", "2024-01-02T00:00:00", "[CONFLICT] Ann - HM00000001 (moved)"),
        event("e2", 2, "2024-01-01T00:00:00", "2024-01-02T00:00:00", None),
    ], schemas.CALENDAR_EVENTS)
    kept = {(r.listing_id, r.confirmation_code) for r in calendar.events_new(stays, events).collect()}
    assert kept == {(1, "HM00000002"), (2, "HM00000001")}
