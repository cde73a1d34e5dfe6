"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn. Turns can
be kept (K), given another role (R) or deleted (D), and empty ones inserted (I). The cheapest edits are a
shortest path through a lattice: its nodes are the number of turns read and the role written last. One search
starts at either end of the conversation, and they meet in between.

Long conversations are cut into blocks of turns. The cheapest edits of each block are found for all roles it
can begin and end with, and then one path through all blocks is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayflow.llm.staging import staged

DELETE_COST, CHANGE_COST, TRUNCATED_COST = 3, 2, 1
#: Turns in a block, as a power of two.
BLOCK_BITS = 9
#: What was written last: nothing, a system, user or assistant turn; and what may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

Edits = tuple[int, str]  # cost and initials


INSERTS = [(last, new) for last, follow in FOLLOWS.items() for new in follow if new in ROLES]


@cache
def steps_from(turn: str, last: str) -> tuple[tuple[str, str, int], ...]:
    """Edits of a turn after the role written last: initial, role written last from then on, cost.

    A turn is its role's initial and its fault: b(lank), d(uplicate), t(runcated) or space.
    """
    role, fault = turn
    steps = [("D", last, DELETE_COST)]
    if fault not in "bd":
        extra = TRUNCATED_COST * (fault == "t")
        steps += [("K", role, extra)] if role in FOLLOWS[last] else []
        steps += [("R", new, CHANGE_COST + extra) for old, new in INSERTS if old == last]
    return tuple(steps)


@cache
def steps_to(turn: str, new: str) -> tuple[tuple[str, str, int], ...]:
    """The same edits by the role that they leave, with the role written before."""
    return tuple((edit, last, cost) for last in FOLLOWS for edit, to, cost in steps_from(turn, last) if to == new)


def cheapest_edits(turns: list[str], start: str, end: str) -> Edits | None:
    """The least costly edits, of these the first in ASCII order, that lead from one role written last to another.

    Of equally costly ways to a node, none is the beginning of another, so the first in order is part of the
    first way overall. The searches go on until no way of the same cost can be left.
    """

    def onward(at: int, last: str) -> Iterator[tuple[str, tuple[int, str], int]]:
        yield from (("I", (at, new), CHANGE_COST) for old, new in INSERTS if old == last)
        if at < len(turns):
            yield from ((edit, (at + 1, new), cost) for edit, new, cost in steps_from(turns[at], last))

    def back(at: int, last: str) -> Iterator[tuple[str, tuple[int, str], int]]:
        yield from (("I", (at, old), CHANGE_COST) for old, new in INSERTS if new == last)
        if at:
            yield from ((edit, (at - 1, old), cost) for edit, old, cost in steps_to(turns[at - 1], last))

    ends = ((0, start), (len(turns), end))
    ways: list[dict[tuple[int, str], Edits]] = [{node: (0, "")} for node in ends]
    heaps = [[(0, 0, node)] for node in ends]
    done: set[tuple[int, tuple[int, str]]] = set()
    best = 0 if ends[0] == ends[1] else None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = int(len(heaps[1]) < len(heaps[0]))
        _, read, node = heappop(heaps[side])
        if (side, node) in done:
            continue
        done.add((side, node))
        cost, edits = ways[side][node]
        for edit, to, extra in back(*node) if side else onward(*node):
            way = (cost + extra, edit + edits if side else edits + edit)
            if to not in ways[side] or way < ways[side][to]:
                ways[side][to] = way
                # Among equal costs, nodes with fewer turns read come first: all ways to a node are then known.
                heappush(heaps[side], (way[0], read + (edit != "I"), to))
            if to in ways[1 - side]:
                total = way[0] + ways[1 - side][to][0]
                best = total if best is None else min(best, total)
    if best is None:
        return None
    crossings = ((ways[0][node], ways[1][node]) for node in ways[0].keys() & ways[1].keys())
    return best, min(a[1] + b[1] for a, b in crossings if a[0] + b[0] == best)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, at) with ``at`` in the order of turns, the same in each use."""
    filled = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    order = ["conv_id", "turn", "role", "text"]
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartitionByRange(*order).sortWithinPartitions(*order)
    return staged(rows.withColumn("at", F.monotonically_increasing_id()), "turns")


def faulty_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, at, fault) for the rows of ordered_turns."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = turns.select("conv_id", "turn", "role", "at", F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise(" ").alias("end"))
    # The first of equal turns is known by its place, so that a turn repeated very often makes no large group.
    firsts = turns.groupBy("conv_id", "role", F.md5("text")).agg(F.min("at").alias("first")).select("first")
    fault = F.when((F.col("end") != "b") & F.col("first").isNull(), "d").otherwise(F.col("end"))
    return rows.join(firsts, F.col("at") == F.col("first"), "left").select("conv_id", "turn", "role", "at", fault.alias("fault"))


def _block_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each block its cheapest edits for each role that can stand before and at its end."""
    names = ["start", "end", "cost", "audit"]
    kind = pa.list_(pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        ways = []
        for turns, is_first, is_last in zip(*(batch.column(c).to_pylist() for c in ("turns", "is_first", "is_last")), strict=True):
            pairs = ((a, b) for a in ([""] if is_first else FOLLOWS) for b in (ENDS if is_last else FOLLOWS))
            found = ((a, b, cheapest_edits([t["role"] + t["fault"] for t in turns], a, b)) for a, b in pairs)
            ways.append([dict(zip(names, (a, b, *way), strict=True)) for a, b, way in found if way])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("block"), pa.array(ways, kind)], ["conv_id", "block", "ways"])


def _through_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Choose one way through the blocks of each conversation: its cost, and each block's start and edits."""
    kind = pa.list_(pa.struct([("block", pa.int64()), ("start", pa.string()), ("audit", pa.string())]))
    for batch in batches:
        costs, parts = [], []
        for blocks in batch.column("blocks").to_pylist():
            whole: dict[str, Edits] = {"": (0, "")}
            came: list[dict[str, dict]] = []
            for block in blocks:
                options: dict[str, tuple[int, str, dict]] = {}
                for way in block["ways"]:
                    if way["start"] in whole:
                        cost, audit = whole[way["start"]]
                        option = (cost + way["cost"], audit + way["audit"], way)
                        if way["end"] not in options or option[:2] < options[way["end"]][:2]:
                            options[way["end"]] = option
                whole = {end: option[:2] for end, option in options.items()}
                came.append({end: option[2] for end, option in options.items()})
            end = min((e for e in ENDS if e in whole), key=whole.__getitem__)
            costs.append(whole[end][0])
            path = []
            for block, ways in zip(reversed(blocks), reversed(came), strict=True):
                path.append({"block": block["block"], "start": ways[end]["start"], "audit": ways[end]["audit"]})
                end = ways[end]["start"]
            parts.append(path[::-1])
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(parts, kind)], ["conv_id", "cost", "parts"])


class Repair:
    """The faults of conversations and their cheapest repair.

    conversations has conv_id, turn, role and text; other columns are ignored. Turns are read in order,
    missing numbers first and equal ones by role and text. A null role or text is read as one space. A turn's
    fault is the first of: blank, duplicate (an equal role and text stand earlier), truncated (it ends
    without a full stop, exclamation or question mark). Blank and duplicate turns must go. Rows without a
    conv_id are one conversation; an empty table gives empty results. A role fits by its first letter.
    """

    def __init__(self, conversations: DataFrame):
        id_type = conversations.schema["conv_id"].dataType.simpleString()
        self.texts = ordered_turns(conversations)
        self.turns = staged(faulty_turns(self.texts), "faulty-turns")
        initial = F.rpad(F.left("role", F.lit(1)), 1, " ")
        block = F.shiftright("at", BLOCK_BITS).alias("block")
        in_order = Window.partitionBy("conv_id").orderBy("block")  # one row for each 512 turns
        blocks = self.turns.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("at", initial.alias("role"), "fault"))).alias("turns"))
        blocks = blocks.withColumns({
            "is_first": F.lag("block").over(in_order).isNull(),
            "is_last": F.lead("block").over(in_order).isNull(),
            "before": F.lag(F.element_at("turns", -1)["role"]).over(in_order),
        })
        self.blocks = staged(blocks, "turn-blocks")
        ways = self.blocks.select("conv_id", "block", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["fault"].alias("fault"))).alias("turns"), "is_first", "is_last")
        ways = ways.mapInArrow(_block_ways, f"conv_id {id_type}, block long, ways array<struct<start: string, end: string, cost: long, audit: string>>")
        gathered = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "ways"))).alias("blocks"))
        chosen = gathered.mapInArrow(_through_blocks, f"conv_id {id_type}, cost long, parts array<struct<block: long, start: string, audit: string>>")
        self.chosen = staged(chosen, "turn-edits")

    def summary(self) -> DataFrame:
        """One row for each conversation: gaps, blank, duplicate, truncated, illegal, cost and audit.

        gaps counts the missing numbers between the first and the last turn, illegal the neighbours whose
        roles can't follow each other, and audit has the initials of the edits.
        """
        count = lambda fault: F.count_if(F.col("fault") == fault)
        turns = self.turns.groupBy("conv_id", "turn").agg(*(count(f).alias(f) for f in "bdt"))  # before numbers are counted
        gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
        faults = turns.groupBy("conv_id").agg(gaps.alias("gaps"), F.sum("b").alias("blank"), F.sum("d").alias("duplicate"), F.sum("t").alias("truncated"))
        roles = F.concat(F.coalesce("before", F.lit("")), F.array_join("turns.role", ""))
        pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("roles") - 1, F.lit(1))), lambda i: F.substring("roles", i, F.lit(2)))
        wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
        illegal = self.blocks.select("conv_id", roles.alias("roles")).groupBy("conv_id").agg(F.sum(wrong).alias("illegal"))
        edits = self.chosen.select("conv_id", "cost", F.array_join("parts.audit", "").alias("audit"))
        same = lambda a, b: F.col(f"{a}.conv_id").eqNullSafe(F.col(f"{b}.conv_id"))
        joined = faults.alias("f").join(illegal.alias("i"), same("f", "i")).join(edits.alias("e"), same("f", "e"))
        return joined.select("f.conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def repaired(self) -> DataFrame:
        """The repaired turns: conv_id, place (in order within a conversation), edit, turn, role and text.

        Inserted turns have no turn number and an empty text.
        """

        names = ["block", "number", "edit", "at", "new_role"]
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.int64(), pa.string()]

        def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, of = [], []
                for i, (block, last, audit, turns) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("block", "start", "audit", "turns")), strict=True)):
                    left = iter(turns)
                    for number, letter in enumerate(audit):
                        turn = None if letter == "I" else next(left)
                        if letter != "D":
                            last = turn["role"] if letter == "K" else FOLLOWS[last][-1]
                            rows.append((block, number, letter, turn and turn["at"], None if letter == "K" else ROLES[last]))
                            of.append(i)
                columns = zip(*rows, strict=True) if rows else [()] * len(names)
                new = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(of, pa.int64())), *new], ["conv_id", *names])

        id_type = self.turns.schema["conv_id"].dataType.simpleString()
        edits = self.chosen.select("conv_id", F.inline("parts")).alias("p").join(self.blocks.alias("b"), F.expr("p.conv_id <=> b.conv_id AND p.block = b.block"))
        edits = edits.select("p.conv_id", "p.block", "start", "audit", "turns")
        edits = edits.mapInArrow(edit, f"conv_id {id_type}, block long, number int, edit string, at long, new_role string")
        old = self.texts.select(F.col("at").alias("old_at"), "turn", "role", "text")
        joined = edits.join(old, F.col("at") == F.col("old_at"), "left")
        return joined.select("conv_id", F.struct("block", "number").alias("place"), "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
