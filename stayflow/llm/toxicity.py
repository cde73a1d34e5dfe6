"""Toxicity scores from a weighted lexicon.

Texts are first folded: letters of other alphabets that look like Latin ones, and digits and signs that
stand for letters, become those letters. The lexicon and its weights come from labelled documents. An
Aho-Corasick automaton finds its terms in a text; those inside a harmless phrase don't count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.jaccard_join import slices
from stayflow.llm.staging import staged

#: Letters that look alike, and digits and signs written for letters.
LOOKALIKES = str.maketrans(
    "аеорсухіјѕАВЕКМНОРСТХІΑΒΕΖΗΙΚΜΝΟΡΤΥΧαοριν" "013457@$",
    "aeopcyxijsabekmhopctxiabezhikmnoptyxaopiv" "oieastas",
)
WORD = re.compile(r"[^\W\d_]+")
#: Phrases in which a term of the lexicon is harmless.
HARMLESS = ("trash can", "trash bin", "clown fish", "class clown", "sore loser", "pond scum")


def fold(text: str) -> str:
    return text.translate(LOOKALIKES).lower()


def learn_lexicon(labelled: DataFrame, least_contexts: int = 8, least_weight: float = 2.0) -> dict[str, float]:
    """Weights of the words that tell toxic documents (toxic = 1) from others.

    A word counts once for each different word before it, so that copies of one document don't make their
    words look typical. The weight is the logarithm of how much more common the word is in toxic ones. The
    lexicon can't have more words than the labelled documents, whose number is bounded.
    """

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, size=1 << 18)):
            seen = set()
            for text, toxic in zip(part.column("text").to_pylist(), part.column("toxic").to_pylist(), strict=True):
                words = WORD.findall(fold(text or ""))
                seen.update(zip(words, ["", *words], [toxic] * len(words), strict=False))
            columns = zip(*seen, strict=True) if seen else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32()), strict=True)], ["word", "before", "toxic"])

    pairs = labelled.select("text", "toxic").mapInArrow(contexts, "word string, before string, toxic int").distinct()
    counts = staged(pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")), "word-contexts")
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    if not total.toxic or not total.other:
        return {}
    weight = F.log((F.col("toxic") + 0.5) / total.toxic) - F.log((F.col("other") + 0.5) / total.other)
    terms = counts.where(F.col("toxic") >= least_contexts).withColumn("weight", weight).where(F.col("weight") >= least_weight)
    return {r.word: r.weight for r in terms.orderBy("word").collect()}


class Lexicon:
    """Finds weighted terms in texts; those inside a harmless phrase don't count."""

    def __init__(self, terms: dict[str, float], harmless: tuple[str, ...] = HARMLESS):
        self.automaton = ahocorasick.Automaton()
        for term in {**dict.fromkeys(harmless, 0.0), **terms}:
            self.automaton.add_word(term, (len(term), terms.get(term, 0.0)))
        self.automaton.make_automaton()

    def hits(self, text: str) -> float:
        """Summed weights of the terms in a folded text."""
        found = []
        for last, (length, weight) in self.automaton.iter(text) if len(self.automaton) else ():
            start, end = last + 1 - length, last + 1
            if not (text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()):
                found.append((start, end, weight))
        calm = [(s, e) for s, e, w in found if not w]
        return sum(w for s, e, w in found if w and not any(a <= s and e <= b for a, b in calm))

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of the hits and of the number of words of each text."""
        counts = [(self.hits(fold(text)), len(text.split())) for text in (x.as_py() or "" for x in texts)]
        return tuple(np.log1p(np.array(counts, float).reshape(-1, 2)).T)


def is_held_out(doc_id) -> F.Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


class ToxicityModel:
    """A lexicon and the logistic curve over (hits, length) that turns them into a score."""

    def __init__(self, docs: DataFrame, labels: DataFrame, fit_rows: int = 10_000):
        """Learn from at most fit_rows labelled documents, chosen by a hash of their ids, none held out."""
        usable = labels.where(~is_held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        chosen = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
        labelled = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "toxicity-labels")
        self.terms = learn_lexicon(labelled)
        self.curve = (0.0, 0.0, -50.0)
        if self.terms:
            rows = staged(self._fit_rows(labelled), "toxicity-features")
            rows = VectorAssembler(inputCols=["strength", "length"], outputCol="features").transform(rows)
            fitted = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(rows)
            self.curve = (*map(float, fitted.coefficients), float(fitted.intercept))

    def _fit_rows(self, labelled: DataFrame) -> DataFrame:
        shared = labelled.sparkSession.sparkContext.broadcast(self.terms)

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(shared.value)
            for part in (part for batch in batches for part in slices(batch)):
                yield pa.RecordBatch.from_arrays([part.column("toxic"), *map(pa.array, lexicon.features(part.column("text")))], ["toxic", "strength", "length"])

        return labelled.mapInArrow(measure, "toxic int, strength double, length double")

    def _scored(self, docs: DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[pa.RecordBatch, np.ndarray]]]:
        """Function that gives the rows of a task in small parts, with their scores."""
        shared = docs.sparkSession.sparkContext.broadcast((self.terms, self.curve))

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
            terms, (strength, length, start) = shared.value
            lexicon = Lexicon(terms)
            for part in (part for batch in batches for part in slices(batch)):
                hits, words = lexicon.features(part.column("text"))
                yield part, np.round(1 / (1 + np.exp(-(hits * strength + words * length + start))), 6)

        return scored

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score) for each row of docs, from 0 to 1.

        A text without any term of the lexicon, such as a null or empty one, scores what the curve gives
        to no hits. Without usable labels every score is 0. Repeated rows are all returned, an empty table
        gives an empty result, and other columns are ignored.
        """
        scored = self._scored(docs)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, scores in scored(batches):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {kind}, score double")

    def accepted(self, docs: DataFrame, threshold: float) -> DataFrame:
        """The rows of docs that score below the threshold, with all their columns, whatever their names."""
        scored = self._scored(docs)

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, scores in scored(batches):
                yield part.filter(pa.array(scores < threshold))

        return docs.mapInArrow(keep, docs.schema)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, unchanged.

    Null and empty texts stay. Repeated rows stay or go together. An empty table gives an empty result.
    """
    return ToxicityModel(docs, labels).accepted(docs, threshold)
