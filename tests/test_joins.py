import datetime
import random

from pyspark.sql import functions as F

from stayflow.operators.joins import DAY_SECONDS, WEEK_SECONDS, _with_buckets, interval_join, substring_join


def test_interval_join_equals_naive(spark):
    rng = random.Random(7)
    base = datetime.datetime(2024, 1, 1)

    def interval():
        start = base + datetime.timedelta(hours=rng.randint(0, 24 * 90))
        hours = rng.randint(-30, 24 * 20) if rng.random() < 0.9 else 24 * 365 * rng.randint(1, 1000)
        return start, start + datetime.timedelta(hours=hours)

    left = [(rng.randint(1, 3), f"l{i}", *interval()) for i in range(150)]
    right = [(rng.randint(1, 3), f"r{i}", *interval()) for i in range(150)]
    ldf = spark.createDataFrame(left, "listing_id int, lid string, ls timestamp, le timestamp")
    rdf = spark.createDataFrame(right, "listing_id int, rid string, rs timestamp, re timestamp")
    cond = (F.col("ls") <= F.col("re")) & (F.col("rs") <= F.col("le"))
    got = {(r.lid, r.rid) for r in interval_join(ldf, rdf, ["listing_id"], ("ls", "le"), ("rs", "re"), cond, DAY_SECONDS).collect()}
    rows = interval_join(ldf, rdf, ["listing_id"], ("ls", "le"), ("rs", "re"), cond).collect()
    assert len(rows) == len({(r.lid, r.rid) for r in rows}), "each pair once"
    want = {
        (a[1], b[1]) for a in left for b in right
        if a[0] == b[0] and a[2] <= b[3] and b[2] <= a[3]
    }
    assert got == want
    assert {(r.lid, r.rid) for r in rows} == want


def test_a_very_long_span_takes_few_rows(spark):
    span = spark.createDataFrame([(datetime.datetime(1500, 1, 1), datetime.datetime(2500, 1, 1))], "s timestamp, e timestamp")
    assert _with_buckets(span, "s", "e", WEEK_SECONDS, "l").count() < 100


def test_substring_join_equals_naive(spark):
    rng = random.Random(3)
    alphabet = "abcAB- "
    texts = [(rng.randint(1, 2), f"t{i}", "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 25)))) for i in range(120)]
    pats = [(rng.randint(1, 2), f"p{i}", "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))) for i in range(80)]
    pats.append((1, "pnull", None))
    tdf = spark.createDataFrame(texts, "listing_id int, tid string, text string")
    pdf = spark.createDataFrame(pats, "listing_id int, pid string, pat string")
    rows = substring_join(tdf, "text", pdf, "pat", ["listing_id"], anchor=4).select("tid", "pid").collect()
    got = [(r.tid, r.pid) for r in rows]
    assert len(got) == len(set(got))
    want = {(t[1], p[1]) for t in texts for p in pats if t[0] == p[0] and p[2] and p[2] in t[2]}
    assert set(got) == want
