"""Rules for hosts and paths on made-up URLs, against a loop over all rules."""

import re

import numpy as np
import pytest

from stayflow.llm import url_rules


def judged(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in rules if None not in r and (not r[0] or host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0]), r[2] == "block"), default=("", None, "allow"))
    return host, path, None if best[1] is None else best[0] + best[1], best[2]


@pytest.fixture
def pages(spark):
    return lambda urls: spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, host string, rule string")


def test_verdicts_equal_a_loop_over_all_rules(spark, pages):
    rng = np.random.default_rng(6)
    labels, paths = ["a", "b", "ab", "a-b", "com", "é"], ["", "/", "/a", "/a/", "/ab/c", "/b"]
    host = lambda n: ".".join(rng.choice(labels, n))
    rules = list({(h, p): (h, p, str(rng.choice(["allow", "block"]))) for h, p in ((host(1 + i % 3), str(rng.choice(paths))) for i in range(60))}.values())
    rules += [("", "/ab/c", "block"), (None, "/", "block"), ("a", None, "block")]
    urls = [f"http{'s' * (i % 2)}://{host(1 + i % 5)}{rng.choice(paths)}{rng.choice(['', '?q=a://b/', '#x'])}" for i in range(400)]
    urls += ["http://WWW.A.com/a"] * 300 + [None, "", "no scheme", "://", "://a", "x://a.b://c/", "http://a.com.", "http://a/" + "b" * 100_000]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages(urls), table).collect()}
    assert got == {i: judged(u, rules) for i, u in enumerate(urls)}


def test_block_wins_among_equal_rules(spark, pages):
    table = spark.createDataFrame([("a", "/", "allow"), ("a", "/", "block"), ("a", "/", "allow")], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages(["x://a/"]), table).collect()] == [(0, "a", "/", "a/", "block")]
    assert url_rules.judge_urls(pages(["x://a/"]), table.limit(0)).first().verdict == "allow"
    assert url_rules.judge_urls(pages([]), table).count() == 0
