"""Operators on small made-up tables, against direct statements of what they compute."""

import hashlib
import os
import re
import string
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from stayflow.llm import byte_bpe, fingerprints, jaccard_join, licenses, line_dedup, metric_search, mixing, queries, secret_scan, token_counts, toxicity


def shingles(text, k=5):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(found[i : i + k]) for i in range(max(1, len(found) - k + 1))) if found else frozenset()


def test_similar_documents_equal_all_pairs(documents, words):
    rng = np.random.default_rng(3)
    base = words(120).split()
    texts = [None, "", " \t ", "one", "One", "one two", words(4), words(4), words(8), words(9), "x" * 100_000, "é " + words(30, "é")]
    for n in range(60):  # edited copies, most linked through the original only
        copy = list(base)
        for at in rng.choice(len(base), n % 7, replace=False):
            copy[at] = f"new{n}x{at}"
        texts.append(" ".join(copy))
    texts += [words(60, "p") + " " + words(40, f"q{n}") for n in range(20)]  # a shared passage is not enough
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.group_similar(documents(texts)).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_similar_documents_linked_through_others_only(documents, words):
    """Texts that drift apart step by step, and families whose originals are too far apart to be linked."""
    rng = np.random.default_rng(8)
    base, texts = words(200).split(), []
    for n in range(40):
        at = rng.integers(len(base))
        base[at] = f"drift{n}"
        texts.append(" ".join(base))
    for family in range(3):
        start = words(150, "f").split()
        start[: 9 * family] = [f"own{family}x{i}" for i in range(9 * family)]
        for n in range(25):
            copy = list(start)
            for at in rng.choice(len(copy), n % 5, replace=False):
                copy[at] = words(150, "f").split()[at] if n % 2 else f"e{family}x{n}x{at}"
            texts.append(" ".join(copy))
    order = rng.permutation(len(texts))
    texts = [texts[i] for i in order]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = {r.doc_id: r.component_id for r in jaccard_join.group_similar(documents(texts).repartition(5)).collect()}
    assert got == dict(enumerate(group))


def test_compared_texts_move_once_to_their_own_place(spark, documents, words, monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMPARED_TOGETHER", 4)  # the first text has more partners
    texts = [words(100), *(words(100 - n) + f" end{n}" for n in range(1, 12)), words(100, "z"), words(100, "z") + " end"]
    docs = documents([*texts, *texts[:3]], ids=[*range(len(texts)), 0, 1, None])
    nodes = jaccard_join.summarise(docs, 5).where("kind = 0").selectExpr("a AS doc_id", "b AS node")
    name = {r.doc_id: r.node for r in nodes.collect() if r.doc_id is not None}
    expected = [(0, n) for n in range(1, 12)] + [(12, 13)]
    pairs = spark.createDataFrame([(name[a], name[b]) for a, b in [*expected, (0, 12)]], "a long, b long")
    close = jaccard_join.close_pairs(pairs, docs, nodes, 5)
    sets = [shingles(t) for t in texts]
    distance = {(name[a], name[b]): round(1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b]), 9) for a, b in expected}
    rows = close.collect()
    assert len(rows) == len(expected) and {(r.a, r.b): round(r.distance, 9) for r in rows} == distance
    moved = [line for line in close._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Repartition" in line]
    assert not moved and "packed" in close._jdf.queryExecution().optimizedPlan().toString()


def test_mix_meets_targets_and_repeats(documents, words):
    sources = [None if i % 10 == 9 else f"s{i % 7}" for i in range(600)]
    docs = documents([None if i % 50 == 0 else words(5 + i % 20) for i in range(600)], sources=sources)
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}
    taken, sizes, targets = Counter(), Counter(), {}
    for r in rows:
        taken[r.source] += r.size * r.copies
        sizes[r.source] += r.size
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2 and r.size == len((r.text or "").split())
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source] and abs(taken[source] - target) <= 13
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)


def test_repeated_lines_stay_in_the_last_document(documents):
    line = "This line stands in many documents"
    texts = [f"a\n{line}", f"\t{line.upper()} \n{line}\nb", line, "short\nshort", None, "", f"{line}\nc"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(documents(texts)).collect()}
    assert got == {0: (2, 1, "a"), 1: (3, 2, "b"), 2: (1, 1, ""), 3: (2, 0, "short\nshort"), 4: (1, 0, ""), 5: (1, 0, ""), 6: (2, 0, f"{line}\nc")}


def test_fingerprints_of_edited_texts(documents, words):
    texts = [words(200, c) for c in "abc"] + [words(200, "a"), None, "", "é" * 50, "one two"]
    rows = fingerprints.fingerprint_edits(documents(texts)).orderBy("doc_id").collect()
    for row, text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[0].fingerprint == rows[3].fingerprint != rows[1].fingerprint
    assert all(0.3 < r.near_edited < 0.7 and r.near_next == 0 for r in rows[:3])


def test_anchors_locate_a_shared_passage(documents):
    rng = np.random.default_rng(4)
    text = lambda n, letter: [f"{letter}{i}" for i in rng.integers(10**6, size=n)]
    shared = text(60, "s")
    texts = [text(7_000, "a") + shared + text(13_000, "b"), text(15_000, "c") + shared + text(5_000, "d")]
    first, second = ({x.hash: x["at"] for x in r.anchors} for r in fingerprints.document_anchors(documents([" ".join(t) for t in texts])).orderBy("doc_id").collect())
    places = [(first[h], second[h]) for h in first.keys() & second.keys()]
    assert len(places) > 20 and all(7_000 <= a <= 7_057 and b - a == 8_000 for a, b in places)


def test_an_inserted_letter_changes_only_anchors_near_it(documents):
    rng = np.random.default_rng(5)
    text = "".join(chr(0x4E00 + i) for i in rng.integers(5_000, size=3_000))
    rows = fingerprints.document_anchors(documents([text, "一" + text, text[:1_500] + "一" + text[1_500:], None, "one two"])).orderBy("doc_id").collect()
    plain, before, within, *none = ({x.hash for x in r.anchors} for r in rows)
    assert len(plain) > 1_000 and len(plain ^ before) <= 3 and len(plain ^ within) <= 6 and none == [set(), set()]


def test_highest_inner_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [rng.normal(size=6).round(2).tolist() for _ in range(700)] + [[0.5] * 6] * 12 + [None, [None] * 6, [float("nan")] * 6]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in enumerate(vectors) if v and v[0] is not None and np.isfinite(v[0])}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, metric_search.top_inner_products(rows, F.col("vec_id") % 50 == 0).collect())) == expected


def test_chunks_encode_like_whole_texts(spark, documents):
    ranks = byte_bpe.read_ranks()
    texts = [None, "", "It's  a   test\n\n  we'll see 'tis 1234 ", "Größe 東京都 " * 30, "a" * 300, " " * 200 + "x", "don't  can't " * 40, "'re 've 'll" * 30]
    texts += texts[-2:]
    docs = documents(texts, ids=[*range(len(texts) - 2), len(texts) - 4, len(texts) - 3])
    encoding: tiktoken.Encoding = byte_bpe._encoding(ranks)
    expected = Counter((t or "").encode() + np.array(encoding.encode_ordinary(t or ""), "<u4").tobytes() for t in texts)
    encoded = byte_bpe.encode(docs, ranks, chunk=64, overlap=32)
    got = encoded.select(F.concat(byte_bpe.decode(spark, F.col("ids"), ranks), "ids").alias("x")).collect()
    assert Counter(bytes(r.x) for r in got) == expected


def test_token_counts_equal_the_tokenizer(documents):
    pieces = token_counts.read_pieces(os.environ["TOKENIZER_DIR"])
    known = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", 0.0) for i in range(256))], 0, True))
    texts = ["", None, "Hello  world\nfoo ", "Größe 東京都 🦜\t!", " lead", "aaaaaaa bbbb", "x" * 500]
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(texts), pieces).collect()}
    assert got == {i: len(known.encode("▁" + t.replace(" ", "▁")).ids) if t else 0 for i, t in enumerate(texts)}


def test_token_counts_keep_common_words_whole(spark, documents, tmp_path):
    texts = ["The quick brown fox jumps over the lazy dog", "The quick answer\nwas the best one", "Größe 12", "", None]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r.n_tokens for r in queries.token_counts(spark, str(tmp_path)).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(texts)}


def test_token_counts_segment_each_word_once(monkeypatch):
    segmented, word = Counter(), token_counts.PieceCounter.word
    monkeypatch.setattr(token_counts.PieceCounter, "word", lambda self, text: segmented.update([text]) or word(self, text))
    counter = token_counts.PieceCounter([("▁", -1.0), ("1", -2.0), ("▁1", -2.5), *((d, -3.0) for d in "023456789")])
    text = " ".join(map(str, range(250_000)))
    (first,), (first_score,) = counter.texts([text])
    counts, scores = counter.texts([None, text, "", "11 é"])
    assert counts.tolist() == [0, first, 0, 5] and scores.tolist()[:3] == [0, first_score, 0]
    assert first == sum(len(w) + (w[0] != "1") for w in text.split()) and max(segmented.values()) == 1


def test_secret_scan_finds_random_strings(documents):
    # All credentials here are made up for the test.
    rng = np.random.default_rng(1)
    alphabet = list(secret_scan.ENCODINGS["base64"][:62])
    keys = ["".join(rng.choice(alphabet, 40)) for _ in range(60)]
    texts = [f"some ordinary words before {k} and quite ordinary words after it, as in any text" for k in keys]
    texts += ["api_key = 'abcdefghijkl'", "token=short", "AKIA" + "A1" * 8, "é deadbeefdeadbeef", "word2word2word2word2word2word2word2word2", None]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(documents(texts)).collect()}
    assert sum(len(rows[i].spans) for i in range(60)) > 45
    known = {i: [tuple(x) for x in rows[i].known] for i in range(60, 66)}
    assert known == {60: [(0, 0, 23)], 61: [], 62: [(0, 1, 20)], 63: [(2, 2, 18)], 64: [], 65: []}


def test_secret_scan_finds_a_single_random_string(documents):
    # The key is made up for the test.
    key = "q7RkZ2vXw9LbT4mJc8NsY1hGf6PdK3uEa5VoWxQi"
    texts = [f"ordinary words before {key} and after it", "a/path/to/some-ordinary-file_name-2024 Donaudampfschifffahrtsgesellschaft"]
    assert [[tuple(x) for x in r.spans] for r in secret_scan.find_secrets(documents(texts)).orderBy("doc_id").collect()] == [[(22, 3, 62)], []]


def test_secret_scan_knows_the_alphabets_of_keys(documents):
    # All keys are made up for the test.
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    rng = np.random.default_rng(4)
    keys = ["".join(rng.choice(list(a), 40)) for a in (digits + "ABCDEF", lower + digits, upper + digits, lower, upper, lower + upper)]
    rows = secret_scan.find_secrets(documents([f"before {key} after" for key in keys])).orderBy("doc_id").collect()
    assert [[tuple(x) for x in r.spans] for r in rows] == [[(7, 3, 47)]] * len(keys)


def test_toxicity_learns_terms_and_folds_letters(spark, documents, words):
    # Made-up documents: toxic ones hold one of two insults.
    rng = np.random.default_rng(2)
    texts, toxic = [], []
    for i in range(400):
        text = rng.permutation(words(60).split()).tolist()
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            text[i % 50] = "idiot" if i % 8 else "loser"
        texts.append(" ".join(text))
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.ToxicityModel(documents(texts), labels)
    new = documents(["what an 1d1ot you are", "аn іdіоt", "a sore loser wins", "nothing here", None, "idiotic"])
    assert [r.score >= 0.7 for r in model.score(new).orderBy("doc_id").collect()] == [True, True, False, False, False, False]
    assert toxicity.ToxicityModel(documents(texts), labels.limit(0)).score(new).agg(F.max("score")).first()[0] == 0
    assert sorted(r.doc_id for r in model.accepted(new, 0.7).collect()) == [2, 3, 4, 5]


def test_license_phrases_and_notices(documents):
    notice = "Permission is hereby granted, free of charge, to any person obtaining one copy of this software"
    texts = ["MIT License. The mit-license!", "GNU General Public License", "general public", notice, None, "é", "license mit"]
    rows = licenses.find_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (5, 2, 0, 3, "mit", "mit"), (4, 1, 1, 1, "gpl", "gpl"), (2, 0, None, None, "", ""), (16, 0, None, None, "", "mit"),
        (0, 0, None, None, "", ""), (1, 0, None, None, "", ""), (2, 0, None, None, "", ""),
    ]


def test_license_names_are_told_apart(documents):
    lgpl = "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"
    texts = {
        "Licensed under CC BY 4.0": "cc-by", "This text is CC BY-SA 4.0": "cc-by-sa", "(CC-BY-NC-ND 3.0)": "cc-by-nc-nd", "licensed under CC BY-NC": "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial license": "cc-by-nc", "Creative Commons Attribution Non-Commercial Share Alike": "cc-by-nc-sa",
        "Creative Commons Attribution license, or under CC BY-ND": "cc-by,cc-by-nd", "in cc by the way": "",
        lgpl.replace("General ", ""): "", lgpl.replace("Lesser ", ""): "gpl",
    }
    rows = licenses.find_licenses(documents(list(texts))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(texts.values())


def test_license_places_equal_a_search_word_by_word(documents):
    rng = np.random.default_rng(9)
    vocabulary = ["MIT", "license", "License,", "Apache", "general", "public", "é", "x-y"]
    texts = [" ".join(rng.choice(vocabulary, n)) for n in range(200)] + ["word " * 200_000 + "MIT license"] * 2
    expected = []
    for text in texts:
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(found)) if found[i : i + phrase.count(" ") + 1] == phrase.split()]
        starts = [i for i, _ in places]
        expected.append((len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))))
    rows = licenses.find_licenses(documents(texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows] == expected


def test_empty_tables(spark, documents):
    docs = documents([])
    ranks = byte_bpe.read_ranks()
    results = [
        jaccard_join.group_similar(docs), mixing.mix_sources(docs), line_dedup.drop_repeated_lines(docs), fingerprints.fingerprint_edits(docs),
        byte_bpe.encode(docs, ranks), token_counts.count_tokens(docs, token_counts.read_pieces()), secret_scan.find_secrets(docs), licenses.find_licenses(docs),
        toxicity.ToxicityModel(docs, spark.createDataFrame([], "doc_id long, toxic int")).score(docs),
        metric_search.top_inner_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
