"""Ranked full-text search of a set of items over all documents, exact to the last tie.

Only the terms of the items matter for their scores. Documents are therefore reduced to bags: how often each
of these terms occurs, and a measure m of the document's length. Documents with equal bags score alike for
every item, so each class of them is scored once, and only then replaced by its members.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.jaccard_join import slices
from stayflow.llm.staging import staged
from stayflow.llm.words import ALPHANUMERIC, batch_words

#: About as many terms of items are looked for in one pass over the documents; more items take more passes.
TERMS_IN_A_PASS = 1_000_000
#: Numbers that a task handles at a time when it scores classes.
CELLS = 2_000_000


def item_terms(items: DataFrame) -> DataFrame:
    """The distinct (item_id, term); terms are 64-bit hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = batch_words(part.column("text"), ALPHANUMERIC)
                item = pa.array(np.repeat(np.arange(part.num_rows), np.diff(words.first)))
                yield pa.RecordBatch.from_arrays([part.column("item_id").take(item), pa.array(words.hashes.view(np.int64))], ["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(scan, "item_id long, term long").distinct()


def bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts): all terms of a text counted, and places in the sorted vocabulary with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # about TERMS_IN_A_PASS at most

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                words = batch_words(part.column("text"), ALPHANUMERIC)
                n = np.diff(words.first)
                place = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                hit = known[place] == words.hashes
                text = np.repeat(np.arange(part.num_rows), n)
                cells, counts = np.unique(text[hit] * len(known) + place[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cells, np.arange(part.num_rows + 1) * len(known)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (cells % len(known), counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, n long, terms array<int>, counts array<int>")


def _best_of_classes(classes: DataFrame, owners: list[int | None], starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> DataFrame:
    """Each task's k best (item_id, doc_id, score) for each item.

    Item i is owners[i] and has the terms from starts[i] up to the next start.
    """
    shared = classes.sparkSession.sparkContext.broadcast((owners, starts, terms, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owners, starts, terms, weights = shared.value
        best: list[list[tuple[int, float]]] = [[] for _ in owners]
        least = np.ones(len(owners), np.int64)  # a score below it can't be among the best
        width = max(1, CELLS // len(terms))
        for batch in batches:
            for part in (batch.slice(at, width) for at in range(0, batch.num_rows, width)):
                sizes = np.diff(part.column("terms").offsets.to_numpy())
                term, tf = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                row = np.repeat(np.arange(part.num_rows), sizes)
                cells = np.zeros((len(weights), part.num_rows), np.int64)
                cells[term, row] = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 8 * part.column("m").to_numpy()[row]))
                scores = np.add.reduceat(cells[terms], starts, axis=0)
                members = part.column("members").to_pylist()
                for item, of in zip(*np.nonzero(scores >= least[:, None]), strict=True):
                    heap = best[item]
                    for member in members[of]:
                        entry = (int(scores[item, of]), -math.inf if member["doc_id"] is None else -member["doc_id"])
                        if len(heap) < k:
                            heapq.heappush(heap, entry)
                        elif entry > heap[0]:
                            heapq.heapreplace(heap, entry)
                    if len(heap) == k:
                        least[item] = heap[0][0]
        found = [(owner, None if doc == -math.inf else -doc, score) for owner, heap in zip(owners, best, strict=True) for score, doc in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return classes.mapInArrow(score, "item_id long, doc_id long, score long")


def _search(docs: DataFrame, terms: DataFrame, k: int) -> DataFrame | None:
    """Candidates for the best k documents of the items of (item_id, term); None if no document or item has a term."""
    rows = terms.toArrow().sort_by("item_id")  # about TERMS_IN_A_PASS at most
    hashes = rows["term"].to_numpy().view(np.uint64)
    if not len(hashes):
        return None
    vocabulary, places = np.unique(hashes, return_inverse=True)
    ids = rows["item_id"].to_pylist()
    starts = np.array([i for i, own in enumerate(ids) if i == 0 or own != ids[i - 1]])

    found = staged(bags(docs, vocabulary), "search-bags")
    total = found.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    if not total.docs:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for row in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one for each term of the vocabulary
        weights[row["term"]] = math.floor(1_000 * math.log((2 * total.docs + 2) / (2 * row["count"] + 1)))

    # Bags are equal if their hashes and then they themselves are. No item needs more than k members of a class.
    m = F.expr(f"10 + (90 * n * {total.docs}) div {total.terms}")
    bag = ["hash", "terms", "counts", "m"]
    found = found.where(F.size("terms") > 0).select("doc_id", "terms", "counts", m.alias("m")).withColumn("hash", F.xxhash64("terms", "counts", "m"))
    place = F.row_number().over(Window.partitionBy(*bag).orderBy(F.col("doc_id").asc_nulls_last()))
    members = found.withColumn("place", place).where(F.col("place") <= k)
    classes = members.groupBy(*bag).agg(F.collect_list(F.struct("doc_id")).alias("members"))
    return _best_of_classes(classes.select("terms", "counts", "m", "members"), [ids[i] for i in starts], starts, places, weights, k)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score highest for each item, over whole texts.

    Terms are runs of digits, letters and all characters beyond ASCII, without regard to the case of A-Z. A
    document's score adds, for each distinct term that it shares with the item, the term's rarity times a
    saturating function of its count, which is lower in long documents. Documents that score 0 are left out,
    and equal scores are ranked by doc_id, missing ones last. Null and empty texts have no terms. Rows that
    repeat a doc_id count as documents of their own; rows that repeat an item_id are one item with the terms
    of all. Empty tables give an empty result, and other columns are ignored.
    """
    terms = staged(item_terms(items), "search-items")
    passes = -(-terms.count() // TERMS_IN_A_PASS)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes)))
    found = [x for i in range(passes) if (x := _search(docs, terms.where(part == i), k)) is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    ranked = reduce(DataFrame.union, found).withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
