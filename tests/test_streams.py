import os
import tempfile

from pyspark.sql import functions as F

from stayflow.operators import mail
from stayflow.plans import ingest, jobs
from stayflow.sources.tables import Tables
from stayflow.streaming import blocked_stream

RUN_TS = "2026-02-01 00:00:00"


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def _split(df, out_dir, column, parts):
    """Write ``df`` as several files ordered by ``column`` (the stream's arrival order)."""
    bounds = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(column) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(column) <= edges[i + 1])
        path = os.path.join(out_dir, f"part{i}")
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_blocked_stream_equals_batch(spark, sf0001):
    t = Tables(spark, sf0001)
    work = tempfile.mkdtemp(prefix="stayflow-feed-")
    feeds_dir = os.path.join(work, "feeds")
    t.ical_feeds.repartition(4, "fetched_at").write.parquet(feeds_dir)
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    blocked_stream.run_blocked_stream(spark, feeds_dir, t.blocked_pages, store, ckpt, RUN_TS)
    blocked_stream.run_blocked_stream(spark, feeds_dir, t.blocked_pages, store, ckpt, RUN_TS)
    streamed = blocked_stream.stored_stream_periods(spark, store).select("listing_id", "start_date", "end_date")
    batch = ingest.blocked_sync(t.ical_feeds, t.blocked_pages).select("listing_id", "start_date", "end_date")
    assert _rows(streamed) == _rows(batch)


def test_small_mail_files_are_taken_together(spark, sf0001, monkeypatch, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    for name in os.listdir(sf0001):
        if name != "mail_messages.parquet":
            os.symlink(os.path.join(sf0001, name), tables / name)
    Tables(spark, sf0001).mail_messages.repartition(5).write.parquet(str(tables / "mail_messages.parquet"))
    monkeypatch.setattr(jobs, "fresh_subdir", lambda root, name: str(tmp_path / name))
    assert jobs.booking_stream(spark, str(tables)).count() > 0
    commits = os.listdir(tmp_path / "booking-stream" / "checkpoint" / "commits")
    assert [name for name in commits if name.isdigit()] == ["0"]
