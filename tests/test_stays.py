"""Reports on stays and reviews, against loops over single nights and single reviews."""

import datetime
import statistics
from collections import defaultdict

import numpy as np
import pytest

from stayflow.operators import stays

D = datetime.date
DAY = datetime.timedelta(days=1)
STAY = "listing_id long, confirmation_code string, name string, arrival_date date, departure_date date, host_payout double, tourist_tax double, number_of_adults int, number_of_children int"


@pytest.fixture(scope="module")
def some_stays():
    # Made-up stays, some over New Year, some without a night.
    rng = np.random.default_rng(7)
    names = ["Ann Lee", "Joanna Ray", "Bo", None, "ANNA"]
    rows = []
    for i in range(300):
        arrival = D(2023, 11, 1) + DAY * int(rng.integers(200))
        departure = arrival + DAY * int(rng.choice([-1, 0, 1, 3, 10, 70]))
        rows.append((i % 3, f"C{i:03}", names[i % 5], arrival, departure, None if i % 17 == 0 else float(i), 0.5, None if i % 7 == 0 else 2, None if i % 5 == 0 else 1))
    return [*rows, (9, "LONG", "Bo", D(2000, 1, 31), D(3000, 1, 1), 1000.0, None, 1, 0)]


def test_revenue_equals_a_loop_over_nights(spark, some_stays):
    rows = some_stays[:-1]
    expected = defaultdict(lambda: [0, 0.0, 0.0])
    for listing, _, _, arrival, departure, payout, tax, *_ in rows:
        nights = [arrival + DAY * n for n in range((departure - arrival).days)]
        for night in nights or [arrival]:
            month = expected[listing, f"{night:%Y-%m}"]
            month[0] += bool(nights)
            month[1] += (payout or 0) / max(1, len(nights))
            month[2] += tax / max(1, len(nights))
    got = {(r.listing_id, r.month): [r.nights, r.host_payout, r.tourist_tax] for r in stays.revenue_by_month(spark.createDataFrame(rows, STAY)).collect()}
    assert got == {k: [v[0], pytest.approx(v[1]), pytest.approx(v[2])] for k, v in expected.items()}
    assert sum(v[1] for v in got.values()) == pytest.approx(sum(r[5] or 0 for r in rows))


def test_long_stays_make_a_row_for_each_month(spark, some_stays):
    months = stays.revenue_by_month(spark.createDataFrame(some_stays[-1:], STAY)).collect()
    assert len(months) == 12_000 and sum(r.nights for r in months) == (D(3000, 1, 1) - D(2000, 1, 31)).days


def test_cleaning_schedule_equals_a_loop(spark, some_stays):
    rows = [r for r in some_stays if r[4] > r[3]]
    expected = set()
    for listing, _, _, _, day, *_ in rows:
        arrivals = [r[3] for r in rows if r[0] == listing and r[3] >= day]
        then = min(arrivals, default=None)
        guests = sum((r[7] or 1) + (r[8] or 0) for r in rows if r[0] == listing and r[3] == then)
        expected.add((listing, day, then, then and (then - day).days, guests if then else None))
    got = stays.cleaning_schedule(spark.createDataFrame(some_stays, STAY))
    assert "name" not in got.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert any(r[3] == 0 for r in expected) and any(r[2] is None for r in expected)


def test_booking_pace_equals_a_loop_over_nights(spark, some_stays):
    # Made-up booking days, some after the arrival, some missing; months a year apart occur.
    rows = [(r[0], r[3] + DAY * (366 * (i % 2)), r[4] + DAY * (366 * (i % 2)), None if i % 11 == 0 else r[3] - DAY * (i * 7 % 250 - 20)) for i, r in enumerate(some_stays[:-1])]
    nights = defaultdict(list)
    for listing, arrival, departure, booked in rows:
        for n in range((departure - arrival).days if booked else 0):
            nights[listing, (arrival + DAY * n).replace(day=1)].append(booked)
    count = lambda listing, month, days: sum(b <= month - DAY * days for b in nights.get((listing, month), []))
    expected = {
        (listing, f"{month:%Y-%m}", days): (count(listing, month, days), len(booked), count(listing, month.replace(year=month.year - 1), days))
        for (listing, month), booked in nights.items()
        for days in (0, 30, 200)
    }
    table = spark.createDataFrame(rows, "listing_id long, arrival_date date, departure_date date, mail_date date")
    got = stays.booking_pace(table, (0, 30, 200)).collect()
    assert len(got) == len(expected) and any(r.nights_last_year for r in got)
    assert {(r.listing_id, r.month, r.days_before): (r.nights, r.final_nights, r.nights_last_year) for r in got} == expected
