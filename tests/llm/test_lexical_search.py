"""Full-text search on made-up documents, against a direct statement of the score."""

import math
import re
from collections import Counter

import numpy as np

from stayflow.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = []
    for item in sorted({i for i, _ in items}):
        wanted = {t for i, text in items if i == item for t in terms(text)}
        scores = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * n_docs // n_terms if n_terms else 0
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in wanted if bag[t])
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        out += [(item, rank, None if doc == math.inf else doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_ranking_equals_brute_force(spark, documents):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(40)] + ["Größe", "東京", "É", "É1"]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    texts = [text(n % 30 + 1) for n in range(150)] + ["W1, w2 w3!"] * 25 + [None, "", " .,", "w1 " * 30_000, "unrelated"]
    ids = [*range(len(texts) - 1, 0, -1), None]
    items = [(1, text(8)), (2, "w1-w2"), (2, "w3"), (3, None), (4, ""), (5, "nowhere"), (6, text(40)), (7, "W1 W1 w1")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.best_documents(documents(texts, ids=ids), table, k=7)
    assert sorted(map(tuple, found.collect())) == ranked(list(zip(ids, texts, strict=True)), items, 7)


def test_many_items_take_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_IN_A_PASS", 5)
    texts = [f"a{i % 5} b{i % 7} c{i}" for i in range(50)]
    items = [(i, f"a{i} b{i} a1") for i in range(6)]
    found = lexical_search.best_documents(documents(texts), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == ranked(list(enumerate(texts)), items, 3)


def test_empty_search(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.best_documents(documents([]), items).count() == 0
    assert lexical_search.best_documents(documents(["a"]), items.limit(0)).count() == 0
