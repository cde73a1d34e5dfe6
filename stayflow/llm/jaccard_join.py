"""Join of documents whose sets of word runs are alike, by size: subsets for light sets, lists for heavy ones.

Two sets with a Jaccard similarity of t or more share an element among the few rarest of each. Inverted
lists of these elements therefore meet every linked pair. For light sets, it is cheaper to enumerate all
pairs of elements of a slightly longer start: few sets share two elements by chance. The size up to which
sets are light is the one with the least expected cost.

A list of many documents never turns into all their pairs. First, each document of a list is compared with
the one that has the fewest rarer elements, mostly the original of a group of near copies. The links found
give groups, and each document a hub that it is close to. Where groups meet in a list, their hubs are compared.
The Jaccard distance is a metric, so the distance of two hubs tells which documents around them can still be
alike; only these are compared as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.components import connected_components
from stayflow.llm.staging import staged
from stayflow.llm.words import batch_words, mix

#: A pair is linked if 7 * shared >= 3 * (size + size), which is a Jaccard similarity of 3/4.
SHARED, SIZES = 7, 3
SLICE_BYTES = 4 << 20
#: Common elements whose frequency orders all sets; all others count as equally rare.
COMMON_ELEMENTS = 400_000
LARGEST_LIGHT_SET = 64
#: Elements among which a task looks for repeated ones.
COUNTED_TOGETHER = 4_000_000
#: Bits of the filter that keeps most unwanted texts out of the shuffle: 8 MB at any size of input.
FILTER_BITS = 1 << 26
#: Documents compared with one other in a single task.
COMPARED_TOGETHER = 1_000
#: Largest Jaccard distance of linked sets, and a margin for rounding.
LINK_DISTANCE = (SHARED - 2 * SIZES) / (SHARED - SIZES)
ROUNDING = 1e-9


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES, sizes: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with ``size`` bytes of text each, or one document; sizes has the bytes of each row if not those of its text."""
    if sizes is None:
        sizes = pc.binary_length(batch.column("text").cast(pa.binary())).fill_null(0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the k-word runs of each text; of all its words if there are fewer."""
    words = batch_words(texts)
    grams, _ = words.grams(k)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= k:
            sets.append(np.unique(grams[first : end - k + 1]))
        elif end > first:
            sets.append(np.frombuffer(blake2b(words.hashes[first:end].tobytes(), digest_size=8).digest(), np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_name(shingles: np.ndarray) -> int:
    """64-bit hash of a whole set; equal sets are one node of the join."""
    return int.from_bytes(blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _longs(*columns) -> list[pa.Array]:
    return [pa.array(np.asarray(c).astype(np.uint64, copy=False).view(np.int64) if getattr(c, "dtype", None) == np.uint64 else c, pa.int64()) for c in columns]


def summarise(docs: DataFrame, k: int) -> DataFrame:
    """Rows (kind 0, doc_id, node, size) for documents and (kind 1, element, count, null) for repeated elements."""

    names = ["kind", "a", "b", "c"]

    def repeated(sets: list[np.ndarray]) -> pa.RecordBatch:
        elements, counts = np.unique(np.concatenate(sets), return_counts=True)
        elements, counts = elements[counts > 1], counts[counts > 1]
        return pa.RecordBatch.from_arrays([pa.array(np.ones(len(counts), np.int32)), *_longs(elements, counts), pa.nulls(len(counts), pa.int64())], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), k)
                nodes, sizes = [set_name(s) if len(s) else None for s in sets], [len(s) for s in sets]
                yield pa.RecordBatch.from_arrays([pa.array([0] * len(sets), pa.int32()), part.column("doc_id"), *_longs(nodes, sizes)], names)
                held.append(np.concatenate(sets))
                if sum(map(len, held)) >= COUNTED_TOGETHER:
                    yield repeated(held)
                    held = []
        if held:
            yield repeated(held)

    return docs.select("doc_id", "text").mapInArrow(scan, "kind int, a long, b long, c long")


def most_frequent(counts: DataFrame) -> pd.DataFrame:
    """The rows of (element, n) with the largest n, in that order; at most COMMON_ELEMENTS reach the driver.

    How many elements there are of each order of frequency decides where to stop.
    """
    order = F.floor(F.log2("n") * 16)
    least, taken = None, 0
    for row in counts.groupBy(order.alias("order")).count().orderBy(F.desc("order")).collect():  # some 1,000 at most
        taken += row["count"]
        if taken > COMMON_ELEMENTS:
            break
        least = row["order"]
    chosen = counts.where(F.lit(False) if least is None else order >= least)
    return chosen.toPandas().sort_values(["n", "element"], ascending=[False, True])


def start_length(size: int) -> int:
    """Number of rarest elements of which a linked set shares one or more."""
    return size - -(-SIZES * size // (SHARED - SIZES)) + 1


def light_size(sizes: dict[int, int], repeats: float) -> int:
    """Largest size for which enumerating pairs of elements costs less than scanning lists.

    sizes has the number of sets of each small size, repeats the mean number of others in a list.
    """
    pairs = lambda s: (start_length(s) + 1) * start_length(s) / 2
    lists = lambda s: start_length(s) * (1 + repeats)

    def cost(limit: int) -> float:
        return sum(n * (pairs(s) * (s <= limit) + lists(s) * (s > limit * SIZES / (SHARED - SIZES))) for s, n in sizes.items())

    return min(range(1, LARGEST_LIGHT_SET + 1), key=cost)


def postings(docs: DataFrame, k: int, common: np.ndarray, light: int) -> DataFrame:
    """(key, node, place) for the rarest elements of each set; place packs the set's size and the element's rank.

    common holds frequent elements, the most frequent first.
    """
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], (len(common) - order).astype(np.int64)))  # at most COMMON_ELEMENTS

    def ranked(shingles: np.ndarray) -> np.ndarray:
        elements, ranks = shared.value
        if not len(elements):
            return shingles
        at = np.minimum(np.searchsorted(elements, shingles), len(elements) - 1)
        rank = np.where(elements[at] == shingles, ranks[at], 0)
        return shingles[np.argsort(rank, kind="stable")]

    def keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = len(shingles)
        shingles, length = ranked(shingles), start_length(size)
        found, ranks = [], []
        if size > light * SIZES / (SHARED - SIZES):  # may meet a heavy set
            found.append(shingles[:length])
            ranks.append(np.arange(length))
        if 1 < size <= light:
            pairs = np.array(list(combinations(np.sort(shingles[: length + 1]), 2)), np.uint64)
            found.append(mix(pairs[:, 0] * np.uint64(3) + pairs[:, 1]))
            ranks.append(np.zeros(len(pairs), np.int64))
        return (np.concatenate(found), np.concatenate(ranks)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch):
                out = []
                for shingles in shingle_sets(part.column("text"), k):
                    node = set_name(shingles)
                    if len(shingles) and node not in seen:  # copies add nothing
                        seen.add(node)
                        key, rank = keys(shingles)
                        out.append((key, np.full(len(key), node), (len(shingles) << 32) + rank))
                if len(seen) > 100_000:
                    seen.clear()
                if out:
                    yield pa.RecordBatch.from_arrays(_longs(*map(np.concatenate, zip(*out, strict=True))), ["key", "node", "place"])

    return docs.select("text").mapInArrow(scan, "key long, node long, place long")


def shared_lists(rows: DataFrame) -> DataFrame:
    """The postings of keys with two nodes or more, each with the first of its list (centre, centre_place).

    Equal postings count once. ``crowded`` marks those that share their list with others besides the centre.
    Lists are read in order, one row after the other, whatever their length.
    """
    names = ["key", "node", "place", "centre", "centre_place"]

    def marked(columns: list[np.ndarray], crowded: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*_longs(*columns), pa.array(crowded)], [*names, "crowded"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((5, 0), np.int64)  # the last row so far, whose list may go on
        held_at = 0  # its position in that list
        for batch in batches:
            key, node, place = (np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held[:3], names[:3], strict=True))
            if not len(key):
                continue
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])])
            key, node, place = key[new], node[new], place[new]
            again = np.concatenate([[held_at > 0], key[1:] == key[:-1]])
            first = np.maximum.accumulate(np.where(again, 0, np.arange(len(key))))
            centre, centre_place, at = node[first], place[first], np.arange(len(key)) - first
            if held_at:  # the first list began in an earlier batch
                begun = np.cumsum(~again) == 0
                centre[begun], centre_place[begun] = held[3, 0], held[4, 0]
                at[begun] += held_at
            columns = [key, node, place, centre, centre_place]
            keep = again[:-1] | again[1:]
            crowded = (at[:-1] > 1) | ((at[:-1] == 1) & again[1:])
            yield marked([x[:-1][keep] for x in columns], crowded[keep])
            held, held_at = np.array([[x[-1]] for x in columns]), int(at[-1])
        if held_at:
            yield marked(list(held), np.array([held_at > 1]))

    in_lists = rows.repartition("key").sortWithinPartitions("key", F.col("place").bitwiseAND(0xFFFFFFFF), "node")
    return in_lists.mapInArrow(scan, "key long, node long, place long, centre long, centre_place long, crowded boolean")


def _size(place: Column) -> Column:
    return F.shiftright(place, 32)


def _left(place: Column) -> Column:
    """Number of elements of a set from this place on."""
    return _size(place) - place.bitwiseAND(0xFFFFFFFF)


def may_link(a: Column, b: Column) -> Column:
    """Whether two sets can be alike if the elements at these places are the first they share."""
    return F.least(_left(a), _left(b)) * SHARED >= (_size(a) + _size(b)) * SIZES


def close_pairs(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """(a, b, distance, linked) for the distinct pairs (a, b) at most three link distances apart, by whole texts.

    Sets further apart tell nothing about those linked to them.

    nodes has (node, doc_id) for each document. Only texts that occur in a pair are moved, compressed: each
    once to a place of its own, and from there to those it is compared with. A node with many partners is
    compared in several parts.
    """
    codec = "zstd"

    def distance(a: np.ndarray, b: np.ndarray) -> tuple[float, bool]:
        small, large = sorted((a, b), key=len)
        if 1 - len(small) / len(large) > 3 * LINK_DISTANCE + ROUNDING:
            return 1.0, False
        total, shared = len(small) + len(large), len(np.intersect1d(small, large, assume_unique=True))
        return 1 - shared / (total - shared), SHARED * shared >= SIZES * total

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [(text or "").encode() for text in part.column("text").to_pylist()]
                names = [set_name(shingles) for shingles in shingle_sets(part.column("text"), k)]
                packed = pa.array([pa.compress(text, codec, asbytes=True) for text in texts], pa.binary())
                yield pa.RecordBatch.from_arrays([*_longs(names, [len(text) for text in texts]), packed], ["node", "bytes", "packed"])

    def sets(part: pa.RecordBatch, side: str, rows: list[int]) -> list[np.ndarray]:
        texts, sizes = part.column(f"{side}_packed"), part.column(f"{side}_bytes")
        return shingle_sets(pa.array([pa.decompress(texts[i].as_buffer(), sizes[i].as_py(), codec, asbytes=True) for i in rows], pa.binary()), k)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, centre = None, np.empty(0, np.uint64)
        for batch in batches:
            for part in slices(batch, sizes=pc.add(batch.column("a_bytes"), batch.column("b_bytes"))):
                a = part.column("a").to_pylist()
                new = [i for i, node in enumerate(a) if node != (a[i - 1] if i else last)]  # pairs of a node mostly follow each other
                centres, found = dict(zip(new, sets(part, "a", new), strict=True)), []
                for i, other in enumerate(sets(part, "b", list(range(len(a))))):
                    centre = centres.get(i, centre)
                    found.append(distance(centre, other))
                last = a[-1]
                distances, linked = (np.array(x) for x in zip(*found, strict=True))
                rows = pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(distances), pa.array(linked)], ["a", "b", "distance", "linked"])
                yield rows.filter(pa.array(distances <= 3 * LINK_DISTANCE + ROUNDING))

    used = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = staged(nodes.join(used, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "wanted-texts")
    texts = docs.where(_may_be_wanted(docs["doc_id"], wanted)).select("text").mapInArrow(pack, "node long, bytes long, packed binary")
    texts = texts.groupBy("node").agg(F.first(F.struct("bytes", "packed")).alias("text"))  # copies and repeated ids count once
    side = lambda s: texts.select(F.col("node").alias(s), F.col("text.bytes").alias(f"{s}_bytes"), F.col("text.packed").alias(f"{s}_packed"))
    crowds = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARED_TOGETHER).cast("long").alias("parts")).where("parts > 1")
    few = pairs.select("a", "b").join(crowds, "a", "left_anti").join(side("b"), "b").join(side("a"), "a")
    members = pairs.select("a", "b").join(crowds, "a").withColumn("part", F.pmod(F.xxhash64("b"), "parts")).drop("parts").join(side("b"), "b")
    centres = side("a").join(crowds, "a").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")
    many = members.join(centres, ["a", "part"]).drop("part")
    return few.unionByName(many).mapInArrow(compare, "a long, b long, distance double, linked boolean")


def _may_be_wanted(doc_id: Column, wanted: DataFrame) -> Column:
    """False only for ids that wanted lacks, by one bit for each id."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    blocks = wanted.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros((FILTER_BITS // 32_768, 4_096), np.uint8)
    for row in blocks.toLocalIterator():  # at most 2,048 blocks
        bits[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = wanted.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_set(places: pd.Series) -> pd.Series:
        at = places.to_numpy()
        return pd.Series(shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1)

    return is_set(F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)))


def hubs_of(links: DataFrame) -> DataFrame:
    """(node, hub, off) for the nodes of links: the centre with most links that a node has, and its distance."""
    crowds = links.groupBy(F.col("a").alias("hub")).agg(F.count(F.lit(1)).alias("crowd"))
    options = links.select(F.col("b").alias("node"), F.col("a").alias("hub"), F.col("distance").alias("off"))
    own = crowds.select(F.col("hub").alias("node"), "hub", F.lit(0.0).alias("off"))
    best = options.union(own).join(crowds, "hub").groupBy("node").agg(F.max_by(F.struct("hub", "off"), F.struct("crowd", "hub")).alias("best"))
    return best.select("node", "best.hub", "best.off")


def links_between_groups(lists: DataFrame, stars: DataFrame, close: DataFrame, groups: DataFrame, docs: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Links (a, b) that join different groups, enough to join all groups that have any.

    stars has the pairs compared so far, close those of them that were close.
    """
    ordered = lambda df, a, b, *more: df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"), *more)

    # Pairs with the centre of a list are done with, and so are lists of a single group.
    by_key = Window.partitionBy("key")
    grouped = lists.where("crowded").join(groups, "node", "left").select("key", "place", F.coalesce("component", "node").alias("group"), "node")
    mixed = F.min("group").over(by_key) < F.max("group").over(by_key)
    grouped = grouped.withColumn("mixed", mixed).where("mixed").drop("mixed")
    members = grouped.join(hubs_of(close.where("linked")), "node", "left")
    members = staged(members.select("key", "place", "group", "node", F.coalesce("hub", "node").alias("hub"), F.coalesce("off", F.lit(0.0)).alias("off")), "open-lists")

    cells = members.groupBy("key", "group", "hub").agg(F.max(_left(F.col("place"))).alias("left"), F.min(_size(F.col("place"))).alias("size"), F.max("off").alias("reach"))
    cells = staged(cells, "list-cells")
    x, y = cells.alias("x"), cells.alias("y")
    may_hold_link = F.least("x.left", "y.left") * SHARED >= (F.col("x.size") + F.col("y.size")) * SIZES
    meetings = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.group") < F.col("y.group")) & may_hold_link)
    meetings = ordered(meetings, "x.hub", "y.hub", F.col("x.key").alias("key"), (F.col("x.reach") + F.col("y.reach")).alias("reach"))
    met = staged(meetings.select("a", "b").distinct(), "hub-pairs")
    tested = ordered(stars, "a", "b")
    new = close_pairs(staged(met.join(tested, ["a", "b"], "left_anti"), "new-hub-pairs"), docs, nodes, k)
    known = ordered(close, "a", "b", "distance", "linked").join(met, ["a", "b"], "left_semi")
    hubs = staged(ordered(new, "a", "b", "distance", "linked").union(known).distinct(), "close-hubs")

    # Two documents are alike only if their hubs are no further apart than the way over both of them.
    apart = hubs.where("NOT linked").select("a", "b", (F.col("distance") - LINK_DISTANCE - ROUNDING).alias("gap"))
    side = lambda s: members.select("key", *(F.col(c).alias(f"{s}_{c}") for c in ("place", "node", "hub", "off")))
    around = meetings.join(apart, ["a", "b"]).where("reach >= gap").select("key", "a", "b", "gap")
    both = around.join(side("x").withColumnRenamed("key", "x_key"), (F.col("key") == F.col("x_key")) & (F.col("a") == F.col("x_hub")) & (F.col("x_off") + LINK_DISTANCE >= F.col("gap")))
    both = both.join(
        side("y").withColumnRenamed("key", "y_key"),
        (F.col("key") == F.col("y_key")) & (F.col("b") == F.col("y_hub")) & (F.col("x_off") + F.col("y_off") >= F.col("gap")) & may_link(F.col("x_place"), F.col("y_place")),
    )
    rest = ordered(both, "x_node", "y_node").distinct().join(tested.union(met), ["a", "b"], "left_anti")
    more = close_pairs(staged(rest, "other-pairs"), docs, nodes, k)
    return hubs.where("linked").select("a", "b").union(more.where("linked").select("a", "b"))


def group_similar(docs: DataFrame, k: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs, over its whole text.

    Documents are linked if the sets of their k-word runs have a Jaccard similarity of 3/4 or more;
    component_id is the smallest doc_id that links lead to, the document's own included. The result tells
    groups, not links: documents already known to be of one group are not compared again. Words are
    separated by white space, and A-Z are read as a-z. A text of fewer words has all of them as its only
    run; a null text or one without words has none and is linked with nothing. Repeated rows are all
    returned; a document without an id has the smallest id of its group, if any. An empty table gives an
    empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    summary = staged(summarise(docs, k), "shingle-summary")
    nodes = summary.where("kind = 0").select(F.col("a").alias("doc_id"), F.col("b").alias("node"), F.col("c").alias("size"))
    counts = summary.where("kind = 1").groupBy(F.col("a").alias("element")).agg(F.sum("b").alias("n"))
    common = most_frequent(staged(counts, "element-counts"))
    small = {r["size"]: r["count"] for r in nodes.where(F.col("size").between(1, 2 * LARGEST_LIGHT_SET)).groupBy("size").count().collect()}
    total = nodes.agg(F.sum("size")).first()[0] or 1
    light = light_size(small, float((common["n"].astype(float) ** 2).sum()) / total)

    common_elements = common["element"].to_numpy(np.int64).view(np.uint64)
    lists = staged(shared_lists(postings(docs, k, common_elements, light)), "shingle-lists")

    stars = lists.where((F.col("centre") != F.col("node")) & may_link(F.col("place"), F.col("centre_place")))
    stars = staged(stars.select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "star-pairs")
    close = staged(close_pairs(stars, docs, nodes, k), "close-stars")
    links = close.where("linked").select("a", "b")
    groups = connected_components(links)
    more = staged(links_between_groups(lists, stars, close, groups, docs, nodes, k), "other-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    joined = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = joined.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("least"))
    result = joined.join(least, "group", "left")
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, k: int = 5) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Of rows that repeat that doc_id, one stays. Rows without a doc_id stay if nothing else is like them.
    """
    kept = group_similar(docs, k).where("component_id IS NULL OR doc_id = component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    joined = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    return joined.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(joined.where("doc_id IS NULL"))
