"""Listings with very many stays: joins compare distinct names and dates, never all stays with each other."""

import datetime
import random

import pytest

from stayflow.operators import calendar

DAY = lambda n: datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)


@pytest.fixture
def joined(monkeypatch):
    """Counts the rows that a module's join makes."""

    def watch(module, name):
        join, counts = getattr(module, name), []

        def counting(*args, **kwargs):
            pairs = join(*args, **kwargs)
            counts.append(pairs.count())
            return pairs

        monkeypatch.setattr(module, name, counting)
        return counts

    return watch


def test_stays_of_the_same_dates_are_compared_once(spark, joined):
    pairs = joined(calendar, "interval_join")
    stays = spark.createDataFrame([(1, f"C{i}", DAY(3), DAY(5), i) for i in range(40)], "listing_id long, confirmation_code string, start_time timestamp, end_time timestamp, seq long")
    events = spark.createDataFrame([], "listing_id long, event_id string, event_start timestamp, event_end timestamp")
    flags = {r.confirmation_code: r.has_conflict for r in calendar.conflict_flags(stays, events, ("seq",)).collect()}
    assert flags == {f"C{i}": i > 0 for i in range(40)}
    assert pairs == [1]


def test_conflicts_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    span = lambda: (lambda start: (DAY(start), DAY(start + rng.choice((0, 2, 3, 7, -2, 400)))))(rng.randrange(900))
    stays = [(rng.randrange(3), f"C{i}", *span(), i) for i in range(60)]
    events = [(rng.randrange(3), f"e{i}", *span()) for i in range(15)]
    meet = lambda a, b: a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]
    expected = {s[1]: any(meet(s, e) for e in events) or any(meet(s, o) and o[4] < s[4] for o in stays) for s in stays}
    flags = calendar.conflict_flags(
        spark.createDataFrame(stays, "listing_id long, confirmation_code string, start_time timestamp, end_time timestamp, seq long"),
        spark.createDataFrame(events, "listing_id long, event_id string, event_start timestamp, event_end timestamp"),
        ("seq",),
    )
    assert {r.confirmation_code: r.has_conflict for r in flags.collect()} == expected
    assert set(expected.values()) == {True, False}
