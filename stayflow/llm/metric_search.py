"""Exact search for the highest inner products with M-trees.

With one more component that brings all vectors to the same length, the highest inner product is the
smallest distance. Each block of rows becomes a tree of pages: a page holds a pivot, the radius that
covers its rows and each row's distance to the pivot. A search takes the pages in the order of the least
distance that they allow and stops when none can hold a better row; within a page, rows whose stored
distance to the pivot rules them out are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.staging import staged

TREE_ROWS = 16_384
PAGE_ROWS = 256
QUERY_ROWS = 512
#: Relative slack for rounding in distances; scores themselves are computed exactly.
SLACK = 1e-9


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Append what each squared length lacks of the longest."""
    points = vectors.astype(float)
    return np.column_stack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(1)))])


class MetricTree:
    """Pages of nearby rows around pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        points = _lift(vectors, longest)
        pivots = points[:: max(1, PAGE_ROWS // 2)]
        nearest = np.concatenate([self._distances(points[i : i + 1024], pivots).argmin(1) for i in range(0, len(points), 1024)])
        groups = (np.flatnonzero(nearest == p) for p in range(len(pivots)))
        self.pages = [g[i : i + PAGE_ROWS] for g in groups for i in range(0, len(g), PAGE_ROWS)]
        self.pivots = np.array([points[page].mean(0) for page in self.pages])
        self.to_pivot = [np.sqrt(((points[page] - pivot) ** 2).sum(1)) for page, pivot in zip(self.pages, self.pivots, strict=True)]
        self.radius = np.array([d.max() for d in self.to_pivot])

    @staticmethod
    def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T))

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """(query id, row id, score) of the k best rows for each query, ties to smaller ids."""
        exact = float(np.abs(queries).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * queries.shape[1] < 2**53
        points = queries.astype(float)
        lengths = (points**2).sum(1)
        distances = self._distances(np.column_stack([points, np.zeros(len(points))]), self.pivots)
        slack = SLACK * (distances.max(initial=0) + 1)
        vectors = self.vectors.astype(float) if exact else self.vectors
        for number, query in enumerate(points if exact else queries):
            least = distances[number] - self.radius
            best: list[tuple[int, int]] = []
            bound = np.inf
            for page in np.argsort(least):
                if least[page] > bound + slack:
                    break
                rows = self.pages[page]
                rows = rows[np.abs(distances[number, page] - self.to_pivot[page]) <= bound + slack]
                rows = rows[self.ids[rows] != ids[number]]
                scores = vectors[rows] @ query
                if len(best) == k:
                    better = scores >= -best[-1][0]
                    rows, scores = rows[better], scores[better]
                if len(rows):
                    best = sorted([*best, *zip((-scores).astype(np.int64).tolist(), self.ids[rows].tolist(), strict=True)])[:k]
                    if len(best) == k:
                        bound = np.sqrt(max(0.0, lengths[number] + self.longest + 2 * best[-1][0]))
            yield from ((int(ids[number]), row, -score) for score, row in best)


def top_inner_products(rows: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows with the highest scores.

    Vectors are read as floor(256 * x) and scores are integers. Ties go to the smaller vec_id. Rows with
    the query's own vec_id are no candidates; of queries that repeat a vec_id one is kept. Rows without a
    vec_id, and vectors that are null or hold null or non-finite components, take no part; shorter
    vectors are read as if they ended in zeros. An empty table gives an empty result.
    """
    spark = rows.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    rows = staged(rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector")), "search-rows")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.agg(F.max(squares).alias("longest"), F.max(F.size("vector")).alias("width"), F.count(F.lit(1)).alias("rows")).first()
    longest, width = sizes.longest or 0.0, sizes.width or 0
    trees = max(1, -(-sizes.rows // TREE_ROWS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each block of queries."""
        for batch in batches:
            for at in range(0, len(batch), QUERY_ROWS):
                part = batch.iloc[at : at + QUERY_ROWS]
                yield pd.DataFrame({"ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "queries": [_matrix(part["vector"], width).tobytes()]})

    def search(key: tuple[int], part: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(part):
            tree = MetricTree(part["vec_id"].to_numpy(np.int64), _matrix(part["vector"], width), longest)
            for ids, queries in zip(blocks["ids"], blocks["queries"], strict=True):
                ids = np.frombuffer(ids, np.int64)
                found += tree.search(ids, np.frombuffer(queries, np.int64).reshape(len(ids), width), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    queries = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = queries.mapInPandas(pack, "ids binary, queries binary")
    blocks = blocks.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))  # the query set meets every tree
    placed = rows.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).cast("int"))
    found = placed.groupBy("tree").cogroup(blocks.groupBy("tree")).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
