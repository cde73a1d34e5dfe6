import datetime
import decimal
import os

import duckdb
import pytest

from stayflow.plans import jobs
from stayflow.plans.reference_sql import load_reference_sql

TABLES = ["listings", "mail_labels", "mail_messages", "calendars", "calendar_events", "ical_feeds", "booking_pages", "blocked_pages"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(load_reference_sql()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root), folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    want = _rows(con.execute(load_reference_sql()[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, tables_dir).collect())
    assert got == want
