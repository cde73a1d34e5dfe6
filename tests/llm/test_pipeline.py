"""The whole corpus pipeline on made-up documents."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

#: Names that the stages use themselves.
CLASHING = ["hits", "n_words", "score", "strength", "lost", "lost_id", "n_lines", "n_dropped", "cut", "epochs", "rest", "mix_source", "size", "copy", "copies", "target", "key", "node", "passed_on"]


@pytest.fixture
def corpus(spark, tmp_path, words):
    """Documents 0-199, a quarter of them toxic; 200-205 are near copies, and 206-209 share a line."""
    rng = np.random.default_rng(3)
    texts = []
    for i in range(200):
        text = [f"{w}{rng.integers(40)}" for w in rng.permutation(words(40).split())]
        text[i % 40] = ("idiot" if i % 8 else "loser") if i % 4 == 0 else text[i % 40]
        texts.append(" ".join(text))
    texts += [words(60, "c") + f" end{i}" for i in range(6)]
    texts += [f"own line {i}\nThis line stands in four documents\nlast line {i}" for i in range(4)] + [None, "", "x"]
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *range(len(CLASHING))) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} long" for c in CLASHING))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path), texts


def test_each_stage_decides_and_keeps_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, found = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        rows = docs.collect()
        assert all(list(r[5:]) == list(range(len(CLASHING))) for r in rows), name
        found[name] = {r.doc_id: r.text for r in rows}
    assert set(found["toxicity"]) == {i for i in range(len(texts)) if i >= 200 or i % 4}
    assert [found["line dedup"][i] for i in (206, 209)] == ["own line 0\nlast line 0", texts[209]]
    assert set(range(200, 206)) & set(found["near duplicates"]) == {200}
    assert set(found["source mix"]) <= set(found["near duplicates"])


def test_pipeline_ends_with_token_ids(spark, corpus):
    folder, texts = corpus
    result = corpus_pipeline.run(spark, folder)
    assert result.select("doc_id", F.length("ids").alias("n")).where("n % 4 != 0").isEmpty()
    digests = {r.doc_id: r.decoded_sha256 for r in result.collect()}
    plain = [i for i in digests if i < 200]
    assert plain and all(digests[i] == hashlib.sha256(texts[i].encode()).hexdigest() for i in plain)
