"""Allow and block rules for hosts and paths, matched with URLs by a sort-merge range join.

A host's labels in reverse, each followed by "#", make its key: www.example.net has net#example#www#. The
hosts that a rule covers are then those whose keys begin with the rule's key, which is one interval in the
sorted order. URLs and rules are sorted together and read once. A stack holds the rules whose intervals are
open, the widest at the bottom, since such intervals are nested or apart.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayflow.llm.staging import staged

#: Hosts end at "#", so it is in none of their labels.
LABEL_END = "#"
#: URLs drawn for each range of the sorted order, to find where ranges begin.
DRAWN_FOR_A_RANGE = 50
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, part: int) -> Column:
    """Host (1) or path (2) of a URL; empty for null or text without "://"."""
    return F.coalesce(F.regexp_extract(url.cast("string"), r"(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit(""))


def host_key(host: Column) -> Column:
    """Key that begins with the keys of all parent domains; empty for an empty host."""
    labels = F.transform(F.reverse(F.split(host, r"\.")), lambda label: F.concat(label, F.lit(LABEL_END)))
    return F.when(host == "", "").otherwise(F.array_join(labels, ""))


def range_starts(urls: DataFrame) -> list[tuple[str, int]]:
    """Where ranges of about equal numbers of URLs begin in the order of (key, salt).

    A drawn set of URLs, whose size depends on the number of ranges only, decides how even the ranges are;
    all URLs go through the join.
    """
    ranges = 4 * int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = urls.select("key", "salt").orderBy("salt", "key").limit(ranges * DRAWN_FOR_A_RANGE)
    # The smallest salts are drawn; scrambled, they still split a host with many URLs evenly.
    order = sorted((row["key"], row["salt"]) for row in drawn.select("key", F.xxhash64("salt").alias("salt")).collect())
    return order[DRAWN_FOR_A_RANGE::DRAWN_FOR_A_RANGE]


def _covered_ranges(starts: list[tuple[str, int]]):
    """Function that tells the first and last range with keys that begin with a given one."""

    @F.pandas_udf("array<int>")
    def covered(keys: pd.Series) -> pd.Series:
        after = lambda key: key[:-1] + chr(ord(key[-1]) + 1) if key else None
        last = lambda key: len(starts) if not key else bisect_left(starts, (after(key),))
        return pd.Series([[bisect_left(starts, (key,)), last(key)] for key in keys], dtype=object)

    return covered


def _range_of(starts: list[tuple[str, int]]):
    @F.pandas_udf("int")
    def number(keys: pd.Series, salts: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(starts, place) for place in zip(keys, salts, strict=True)], dtype="int32")

    return number


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The URLs of rows sorted by range and key, rules first, with the rule that each obeys."""
    stack: list[tuple[str, dict[str, str]]] = []  # keys with the verdicts of their paths
    here = None
    for batch in batches:
        found = []
        is_url, ranges, keys, paths, verdicts = (batch.column(c).to_pylist() for c in ("is_url", "range", "key", "path", "verdict"))
        for url, at, key, path, verdict in zip(is_url, ranges, keys, paths, verdicts, strict=True):
            if at != here:
                stack, here = [], at
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if url:
                found.append(_longest(stack, path))
                continue
            if not stack or stack[-1][0] != key:
                stack.append((key, {}))
            rules = stack[-1][1]
            rules[path] = min(verdict, rules.get(path, verdict), key=lambda v: v != "block")
        urls = batch.filter(batch.column("is_url")).select(["page_id", "host", "path"])
        columns = [pa.array([f[i] for f in found], pa.string()) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*urls.columns, *columns], ["page_id", "host", "path", "rule_key", "rule_path", "verdict"])


def _longest(stack: list[tuple[str, dict[str, str]]], path: str) -> tuple[str | None, str | None, str | None]:
    """Key, path and verdict of the longest rule that fits; of equally long ones, the one with the longer host."""
    best, length = (None, None, None), -1
    for key, rules in reversed(stack):
        host = max(0, len(key) - len(LABEL_END))
        for size in range(len(path), -1, -1) if len(rules) > len(path) else sorted({len(p) for p in rules}, reverse=True):
            if host + size <= length:
                break
            if size <= len(path) and (verdict := rules.get(path[:size])):
                best, length = (key, path[:size], verdict), host + size
                break
    return best


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of pages, by the longest rule that fits its URL.

    rules has host, path and verdict (allow or block). A rule fits its host and all subdomains if the URL's
    path begins with the rule's; a rule with an empty host fits all. A null or a text without "://" has an
    empty host and path. The host ends at the first slash, question mark or hash; A-Z in it are read as a-z.
    Where no rule fits, rule is null and the verdict is ``default``. Of rules with the same host and path,
    block wins; rules with a null are ignored. Repeated rows are all returned, an empty table gives an empty
    result, and other columns are ignored. Rules may be many: none is sent to all tasks unless it covers
    URLs in each. URLs of one host are spread over several tasks if they are many.
    """
    host = F.translate(url_part(F.col("url"), 1), UPPER, LOWER)
    urls = pages.select(F.col("page_id").cast("long"), host.alias("host"), url_part(F.col("url"), 2).alias("path"), F.xxhash64("page_id", "url").alias("salt"))
    urls = staged(urls.withColumn("key", host_key(F.col("host"))), "urls")
    starts = range_starts(urls)
    urls = urls.select(_range_of(starts)("key", F.xxhash64("salt")).alias("range"), "key", F.lit(True).alias("is_url"), "page_id", "host", "path", F.lit(None).cast("string").alias("verdict"))

    known = rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict").dropna().withColumn("key", host_key(F.col("host")))
    known = known.withColumn("covered", _covered_ranges(starts)("key"))
    known = known.select(F.explode(F.sequence(F.col("covered")[0], F.col("covered")[1])).alias("range"), "key", F.lit(False).alias("is_url"), F.lit(None).cast("long").alias("page_id"), "host", "path", "verdict")

    rows = known.union(urls).repartition("range").sortWithinPartitions("range", "key", "is_url")
    judged = rows.mapInArrow(_sweep, "page_id long, host string, path string, rule_key string, rule_path string, verdict string")
    rule_host = F.array_join(F.reverse(F.split(F.left("rule_key", F.length("rule_key") - 1), LABEL_END)), ".")
    return judged.select("page_id", "host", "path", F.concat(rule_host, "rule_path").alias("rule"), F.coalesce("verdict", F.lit(default)).alias("verdict"))
