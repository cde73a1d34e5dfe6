"""Licence mentions and notices found by diagonal voting.

All runs of two words of all documents are joined with those of the templates. A match votes for the
diagonal "place in the document minus place in the template": a copied passage collects its votes on one
diagonal, or on neighbouring ones where words were added or left out. The spans found are then checked: names
must be there word by word, and notices with the words that tell them from those of other licences.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.staging import staged
from stayflow.llm.words import ALPHANUMERIC, batch_words

#: Short names of licences; each place where all words follow one another counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Sentences of licence notices, of which most has to be there: label, and words that must be.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit", "free of charge"),
    "you may not use this file except in compliance with the license": ("apache", "compliance with the license"),
    "you can redistribute it and or modify it under the terms of the gnu general public license": ("gpl", "gnu general public license"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd", "source and binary forms"),
}
#: Conditions of the Creative Commons licences: short names, and how they are written out.
CONDITIONS = {"nc": ("noncommercial", "non commercial"), "sa": ("sharealike", "share alike"), "nd": ("noderivatives", "noderivs", "no derivatives")}


def creative_commons_names() -> dict[str, str]:
    """Names of all Creative Commons licences that ask for attribution, short and written out, with their labels."""
    names = {f"cc by {version} 0": "cc-by" for version in (2, 3, 4)}
    for parts in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc", "by", *parts))
        names |= {" ".join((*start, "cc", "by", *parts)): label for start in (("under",), ()) if start or parts}
        names |= {" ".join(("creative commons attribution", *written)): label for written in product(*(CONDITIONS[c] for c in parts))}
    return names


GRAM = 2
#: A notice may have this many words more or less than its template between two matching parts.
DRIFT = 2
LEAST_COVERAGE = 0.75


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text with its number of words (place null), and one for each run of words."""
    for batch in batches:
        for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
            words = batch_words(part.column("text"), ALPHANUMERIC)
            hashes, whole = words.grams(GRAM)
            start = np.flatnonzero(whole)
            text = np.searchsorted(words.first, start, side="right") - 1
            every = np.arange(part.num_rows)
            rows = pa.array(np.concatenate([every, text]))
            place = pa.array(np.concatenate([every, start - words.first[text]]), mask=np.arange(len(rows)) < len(every))
            value = pa.array(np.concatenate([np.diff(words.first), hashes[start].view(np.int64)]))
            columns = [part.column("doc_id").take(rows), part.column("text_hash").take(rows), place, value]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "place", "value"])


def template_grams(docs: DataFrame, phrases: dict[str, str], notices: dict[str, tuple[str, str]]) -> DataFrame:
    """Hash and place of each run of words in the templates; their number is fixed.

    ``needed`` has the places that a span can't lack: all of a phrase's or name's.
    """
    rows = []
    exact = [(text, label, text, kind) for kind, names in (("phrase", phrases), ("name", creative_commons_names())) for text, label in names.items()]
    for number, (text, label, words, kind) in enumerate([*exact, *((text, *about, "notice") for text, about in notices.items())]):
        hashes, _ = batch_words(pa.array([text]), ALPHANUMERIC).grams(GRAM)
        first = text[: text.index(words)].count(" ")
        needed = list(range(first, first + words.count(" ")))
        rows += [(int(h), number, label, kind, at, len(hashes), needed) for at, h in enumerate(hashes.view(np.int64))]
    return docs.sparkSession.createDataFrame(rows, "gram long, template int, label string, kind string, at int, n_grams int, needed array<int>")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, str]] = NOTICES) -> DataFrame:
    """For each row of docs: n_words, the places of phrases, their labels, all labels and a score.

    n_base counts the places where a phrase stands, first_word and last_word are the smallest and largest
    of them (null if there are none). labels also has those of Creative Commons names, the longest at each
    place, and of notices of which three quarters are found, their telling words included; score is the
    largest share found of any template, 1 for a phrase. Texts are read without regard to
    the case of A-Z. A null text has no words. Repeated rows are all returned, an empty table gives an
    empty result, and other columns are ignored.
    """
    templates = F.broadcast(template_grams(docs, phrases, notices))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    rows = rows.mapInArrow(_grams, "doc_id long, text_hash long, place long, value long")
    same = F.col("place").isNotNull() & (F.col("value") == F.col("gram"))
    rows = staged(rows.join(templates, same, "left").where("place IS NULL OR gram IS NOT NULL"), "license-votes")

    document = ["doc_id", "text_hash"]
    start = (F.col("place") - F.col("at")).alias("start")
    votes = rows.where("place IS NOT NULL").groupBy(*document, "template", "label", "kind", "n_grams", "needed", start).agg(F.collect_set("at").alias("found"))
    near = Window.partitionBy(*document, "template").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    merged = F.when(F.col("kind") == "notice", F.array_distinct(F.flatten(F.collect_list("found").over(near)))).otherwise(F.col("found"))
    spans = votes.withColumn("found", merged).withColumn("share", F.size("found") / F.col("n_grams"))
    is_there = (F.size(F.array_except("needed", "found")) == 0) & (F.col("share") >= LEAST_COVERAGE)
    spans = spans.where(is_there | (F.col("kind") == "notice"))
    longest = F.max("n_grams").over(Window.partitionBy(*document, "kind", "start"))
    spans = spans.withColumn("longest", longest)
    is_base = F.col("kind") == "phrase"
    is_found = is_there & ((F.col("kind") != "name") | (F.col("n_grams") == F.col("longest")))
    found = spans.where(is_found).groupBy(*document).agg(
        F.count(F.when(is_base, 1)).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(is_base, F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set("label"))).alias("labels"),
        F.max("share").alias("score"),
    )
    texts = rows.where("place IS NULL").select(*document, F.col("value").alias("n_words"))
    joined = texts.alias("t").join(found.alias("f"), F.expr("t.doc_id <=> f.doc_id AND t.text_hash = f.text_hash"), "left")
    default = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    columns = ["n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return joined.select("t.doc_id", "n_words", *(F.coalesce(c, F.lit(default[c])).alias(c) if c in default else F.col(c) for c in columns))
