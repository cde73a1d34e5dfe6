"""Conversation repair on made-up turns, against all edits in order of their cost."""

import re
from itertools import product

import numpy as np
import pytest

from stayflow.llm import conversation_repair
from stayflow.llm.conversation_repair import Repair


def all_ways(turns):
    """Cheapest edits by plain dynamic programming over (cost, edits) of every role written last."""
    ways = {"": (0, "")}
    for n in range(len(turns) + 1):
        for _ in range(2):  # more than two turns are never inserted at one place
            for last, new in [("", "u"), ("s", "u"), ("u", "a"), ("a", "u")]:
                if last in ways:
                    cost, edits = ways[last]
                    ways[new] = min(ways.get(new, (99999, "")), (cost + 2, edits + "I"))
        if n == len(turns):
            return min(w for last, w in ways.items() if last in ("", "a"))
        (role, fault), after = turns[n], {}
        for last, (cost, edits) in ways.items():
            options = [(last, 3, "D")]
            if fault not in "bd":
                options += [(new, 2 * (e == "R") + (fault == "t"), e) for new in "sua" for e in "KR" if last + new in ("s", "u", "su", "ua", "au") and (new == role if e == "K" else new != "s")]
            for new, extra, edit in options:
                after[new] = min(after.get(new, (99999, "")), (cost + extra, edits + edit))
        ways = after


def test_two_searches_find_the_first_of_the_cheapest_edits():
    kinds = [role + fault for role in "suax" for fault in " bdt"]
    for n in range(4):
        for turns in product(kinds, repeat=n):
            found = min(w for end in ("", "a") if (w := conversation_repair.cheapest_edits(list(turns), "", end)))
            assert found == all_ways(turns), turns
    rng = np.random.default_rng(5)
    for _ in range(300):
        turns = rng.choice(kinds, rng.integers(4, 40)).tolist()
        assert min(w for end in ("", "a") if (w := conversation_repair.cheapest_edits(turns, "", end))) == all_ways(turns), turns


@pytest.mark.parametrize("block_bits", [9, 1])
def test_repaired_conversations_are_sound(spark, monkeypatch, block_bits):
    # All turns are made up for the test.
    monkeypatch.setattr(conversation_repair, "BLOCK_BITS", block_bits)
    rng = np.random.default_rng(block_bits)
    rows = []
    for conv in range(60):
        for turn in range(conv % 12):
            role, text = rng.choice(["user", "assistant", "system", "tool"], p=[0.45, 0.45, 0.05, 0.05]), rng.choice(["Yes.", "No!", "Well", " \t", "", "Why? "])
            rows.append((conv, None if rng.random() < 0.05 else int(turn * 1.2), str(role), str(text), 7))
    rows += [(99, 1, None, None, 7), (99, 1, "user", "Hi.", 7), (99, 1, "user", "Hi.", 7), (100, None, "", "x" * 100_000, 7)]
    repair = Repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int"))

    expected = {}
    for conv in {r[0] for r in rows}:
        own = sorted(((t, r or " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        seen, codes = set(), []
        for _, role, text in own:
            words = text.strip(" \t")
            fault = "b" if not words else "d" if (role, text) in seen else " " if words[-1] in ".!?" else "t"
            seen.add((role, text))
            codes.append((role[:1] or " ") + fault)
        numbers = {t for t, _, _ in own if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(codes, codes[1:], strict=False))
        expected[conv] = (gaps, *(sum(c[1] == f for c in codes) for f in "bdt"), illegal, *all_ways(codes))
    assert {r.conv_id: tuple(r)[1:] for r in repair.summary().collect()} == expected

    repaired = {}
    for r in repair.repaired().orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(r)
    for conv, (*_, audit) in expected.items():
        turns = repaired.get(conv, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in turns))
        assert "".join(r.edit for r in turns) == audit.replace("D", "")
        assert all((r.edit == "I") == (r.text == "") for r in turns)


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.summary().count() == repair.repaired().count() == 0
