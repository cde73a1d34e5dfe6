import datetime
import json
import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from stayflow import schemas
from stayflow.operators import analytics, bookings
from stayflow.sources import pages

READ_FORM = {
    "Name": {"type": "title", "title": [{"type": "text", "text": {"content": "Ann "}, "plain_text": "Ann "},
                                        {"type": "text", "text": {"content": "Lee"}, "plain_text": "Lee"}]},
    "Confirmation Code": {"type": "rich_text", "rich_text": [{"text": {"content": "HM00000001"}, "plain_text": "HM00000001"}]},
    "Arrival Date": {"type": "date", "date": {"start": "2024-03-05T00:00:00.000+01:00"}},
    "Departure Date": {"type": "date", "date": {"start": "N/A-01-N/A"}},
    "Number of Adults": {"type": "number", "number": 2.0},
    "Number of Nights": {"type": "number", "number": 2.5},
    "Rating": {"type": "number", "number": None},
    "Country": {"type": "select", "select": None},
    "City": {"type": "rich_text", "rich_text": [{"plain_text": "N/A"}]},
    "Host Payout": {"type": "number", "number": 100.5},
    "Guest Payout": {"type": "number", "number": 0},
    "Insert Date": {"type": "rich_text", "rich_text": [{"plain_text": "2024-03-01 10:00:00"}]},
}


def test_flatten_and_coerce_read_form(spark):
    df = spark.createDataFrame([("p1", 1, False, datetime.datetime(2024, 1, 1), json.dumps(READ_FORM))], schemas.PAGES)
    flat = pages.booking_pages_flatten(df).collect()[0]
    assert flat.name == "Ann Lee" and flat.number_of_nights == 2.5 and flat.country is None
    assert flat.departure_date == "N/A-01-N/A" and flat.rating is None
    typed = bookings.booking_coerce(pages.booking_pages_flatten(df)).collect()[0]
    assert typed.arrival_date == datetime.date(2024, 3, 5) and typed.departure_date is None
    assert typed.number_of_adults == 2 and typed.number_of_nights is None
    assert typed.city is None and typed.insert_date == datetime.datetime(2024, 3, 1, 10, 0)


def type7(values, p):
    return float(np.quantile(np.array(values, dtype=float), p, method="linear"))


def test_box_stats_against_numpy(spark):
    rng = random.Random(5)
    rows = []
    for month in ("2024-01", "2024-02", "2024-03"):
        for _ in range(rng.randint(1, 40)):
            rows.append((month, float(rng.choice([50, 60, 60, 75, 80, 90, 400, 5]))))
    rows.append(("2024-03", None))
    df = spark.createDataFrame(rows, "m string, v double")
    got = {r.m: r for r in analytics.box_stats(df, F.col("m"), "m", F.col("v")).collect()}
    for month in {r[0] for r in rows}:
        vals = [v for m, v in rows if m == month and v is not None]
        q1, med, q3 = type7(vals, 0.25), type7(vals, 0.5), type7(vals, 0.75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        g = got[month]
        assert g.n == len(vals) and g.min == min(vals) and g.max == max(vals)
        assert abs(g.q1 - q1) < 1e-9 and abs(g.median - med) < 1e-9 and abs(g.q3 - q3) < 1e-9
        assert g.lower_whisker == min(v for v in vals if v >= lo)
        assert g.upper_whisker == max(v for v in vals if v <= hi)
        assert g.n_outliers == sum(1 for v in vals if v < lo or v > hi)


def test_year_filter_and_empty_means(spark):
    d = datetime.date
    df = spark.createDataFrame(
        [("a", d(2024, 1, 1), 2, None, 10.0), ("b", d(2023, 1, 1), 2, 5.0, 1.0), ("c", None, 3, 1.0, 1.0), ("e", d(2024, 6, 1), 2, 0.0, None)],
        "page_id string, arrival_date date, number_of_nights int, host_payout double, guest_payout double",
    )
    in_year = bookings.bookings_in_year(df, 2024)
    assert sorted(r.page_id for r in in_year.collect()) == ["a", "e"]
    by = {r.number_of_nights: r for r in analytics.payout_by_nights(in_year).collect()}
    assert (by[2].avg_host_payout, by[2].avg_guest_payout) == (0.0, 10.0)
    no_dates = df.withColumn("arrival_date", F.lit(None).cast("date"))
    assert bookings.bookings_in_year(no_dates, 2024).count() == 4
    long = {(r.number_of_nights, r.payout_type): r.avg_payout for r in analytics.payout_by_nights_long(analytics.payout_by_nights(in_year)).collect()}
    assert long == {(2, "Host Payout"): 0.0, (2, "Guest Payout"): 10.0}


def test_latest_per_code_and_guest_keys(spark):
    ts = datetime.datetime
    df = spark.createDataFrame(
        [("p1", "C1", ts(2024, 1, 1), "Zoé  Martin", 1), ("p2", "C1", ts(2024, 2, 1), " zoé martin", 1),
         ("p3", "C1", ts(2024, 2, 1), "x", 1), ("p4", None, ts(2024, 1, 1), "y", 1), ("p5", None, ts(2024, 1, 1), "y", 1)],
        "page_id string, confirmation_code string, created_time timestamp, name string, listing_id bigint",
    )
    latest = {r.page_id for r in bookings.latest_per_code(df).collect()}
    assert latest == {"p3", "p4", "p5"}
    keys = {r.page_id: r.k for r in df.select("page_id", analytics.guest_key(F.col("name")).alias("k")).collect()}
    assert keys["p1"] == keys["p2"] == "zoé martin"
