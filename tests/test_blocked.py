import datetime

from stayflow import schemas
from stayflow.plans import jobs, writers
from stayflow.sources import pages

FEED = (
    "BEGIN:VCALENDAR\r\nBEGIN:VEVENT\r\nDTEND;VALUE=DATE:20250311\r\nDTSTART;VALUE=DATE:20250304\r\n"
    "UID:a@x\r\nSUMMARY:Airbnb (Not \r\n available)\r\nEND:VEVENT\r\n"
    "BEGIN:VEVENT\r\nDTSTART;VALUE=DATE:20250401\r\nDTEND;VALUE=DATE:20250409\r\nSUMMARY:Airbnb (Not available)\r\nEND:VEVENT\r\n"
    "BEGIN:VEVENT\nDTSTART;VALUE=DATE:20250228\nDTEND;VALUE=DATE:20250230\nsummary;LANGUAGE=en:Airbnb (Not available)\\, x\nEND:VEVENT\n"
    "BEGIN:VEVENT\r\nDTSTART:20250501T100000Z\r\nDTEND:20250502T100000Z\r\nSUMMARY:airbnb (not available)\r\nEND:VEVENT\r\n"
    "END:VCALENDAR\r\n"
)


def test_refresh_adds_new_periods_and_archives_lifted_ones(spark, tmp_path):
    # Made-up snapshots of one listing, one a day.
    day = lambda n: datetime.datetime(2025, 3, n, 12)
    event = lambda start, end: f"BEGIN:VEVENT\r\nDTSTART;VALUE=DATE:202503{start:02}\r\nDTEND;VALUE=DATE:202503{end:02}\r\nSUMMARY:Airbnb (Not available)\r\nEND:VEVENT\r\n"
    stays, over, back, lifted, long = (20, 22), (1, 3), (24, 25), (26, 28), (10, 30)
    shown = {1: [stays, over, back, lifted, long], 2: [stays, over, lifted], 3: [stays, back], 4: [stays, back]}
    feeds = spark.createDataFrame([(1, day(n), "u", "BEGIN:VCALENDAR\r\n" + "".join(event(*p) for p in periods) + "END:VCALENDAR\r\n") for n, periods in shown.items()], schemas.ICAL_FEEDS)
    cells = lambda start, end: f'{{"start_date":{{"date":{{"start":"2025-03-{start:02}"}}}},"end_date":{{"date":{{"start":"2025-03-{end:02}"}}}}}}'
    stored = spark.createDataFrame([("a", 1, False, day(1), cells(*lifted)), ("b", 1, False, day(2), cells(*long)), ("c", 1, True, day(4), cells(*back))], schemas.PAGES)
    first, second = tmp_path / "first", tmp_path / "second"
    feeds.write.parquet(str(first / "ical_feeds.parquet"))
    feeds.write.parquet(str(second / "ical_feeds.parquet"))
    stored.write.parquet(str(first / "blocked_pages.parquet"))

    got = {(r.start_date.day, r.end_date.day): (r.is_stored, r.last_seen, r.lifted_at) for r in jobs.blocked_refresh(spark, str(first)).collect()}
    assert got == {
        stays: (False, day(4), None), over: (False, day(2), None), back: (False, day(4), None),
        lifted: (True, day(2), day(3)), long: (True, day(2), day(3)),
    }
    assert writers.run_blocked_refresh(spark, str(first), str(second), "2025-03-05 00:00:00") == {"new_periods": 3, "blocked_pages": 6}
    table = spark.read.parquet(str(second / "blocked_pages.parquet"))
    assert {r.id for r in table.where("archived").collect()} == {"a", "b", "c"}
    again = writers.run_blocked_refresh(spark, str(second), str(tmp_path / "third"), "2025-03-06 00:00:00")
    assert again == {"new_periods": 0, "blocked_pages": 6}
    assert spark.read.parquet(str(tmp_path / "third" / "blocked_pages.parquet")).exceptAll(table).isEmpty()
