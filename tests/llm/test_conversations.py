"""Conversation repair against exhaustive search. All turns here are made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from chainlens.llm import conversations as cv


def exhaustive(codes: str) -> tuple[int, str]:
    """The cheapest edits by trying every repaired length and every choice."""

    def role(k: int, system: bool) -> str:
        return "s" if system and k == 0 else "ua"[(k - system) % 2]

    @lru_cache(None)
    def rest(row: int, k: int, system: bool, wanted: int) -> tuple[float, str]:
        options = [(0, "")] if row == len(codes) and k == wanted else []
        if k < wanted and role(k, system) != "s":
            more = rest(row, k + 1, system, wanted)
            options.append((2 + more[0], "I" + more[1]))
        if row < len(codes):
            more = rest(row + 1, k, system, wanted)
            options.append((3 + more[0], "D" + more[1]))
            if codes[row] != "-" and k < wanted:
                more, cut = rest(row + 1, k + 1, system, wanted), int(codes[row].isupper())
                if codes[row].lower() == role(k, system):
                    options.append((cut + more[0], "K" + more[1]))
                if role(k, system) != "s":
                    options.append((2 + cut + more[0], "R" + more[1]))
        return min(options, default=(10**9, ""))

    longest = 2 * len(codes) + 2
    return min(rest(0, 0, s, n) for s in (False, True) for n in range(longest) if (n - s) % 2 == 0 and (n != 1 or not s))


@pytest.fixture(scope="module")
def codes() -> list[str]:
    rng = random.Random(1)
    return ["", "s", "a", "x"] + ["".join(rng.choices("suaxSUA-", (2, 6, 6, 1, 1, 2, 2, 2), k=rng.randint(1, 9))) for _ in range(400)]


def test_cheapest_edits(codes):
    for c in codes:
        assert cv.cheapest(c) == exhaustive(c), c


def rows_of(codes: str) -> list[tuple]:
    roles = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
    return [(roles[c.lower()], "" if c == "-" else f"word {i}" + "." * c.islower()) for i, c in enumerate(codes)]


@pytest.mark.parametrize("piece", [1000, 2])
def test_repaired_conversations(spark, codes, piece, monkeypatch):
    monkeypatch.setattr(cv, "PIECE", piece)
    some = codes[4:80]
    table = [(i, t, role, text, "x") for i, c in enumerate(some) for t, (role, text) in enumerate(rows_of(c))]
    docs = spark.createDataFrame(table, "conv_id long, turn int, role string, text string, audit string").repartition(4)
    audits = cv.audited(docs).cache()
    found = {r["conv_id"]: r for r in audits.collect()}
    assert {i: (r["cost"], r["audit"]) for i, r in found.items()} == {i: exhaustive(c) for i, c in enumerate(some)}
    after = defaultdict(list)
    for r in cv.repaired(docs, audits).collect():
        assert r["place"] == len(after[r["conv_id"]])
        after[r["conv_id"]].append(r)
    given = {(i, t): (role, text) for i, t, role, text, _ in table}
    for i, r in found.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(a["role"][0] for a in after[i]))
        assert [a["edit"] for a in after[i]] == [x for x in r["audit"] if x != "D"]
        for a in after[i]:
            role, text = given.get((i, a["turn"]), ("", ""))
            assert a["text"] == text and (a["edit"] != "K" or a["role"] == role)


def test_faults(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello"), (1, 1, "user", "Hello"), (1, 4, "assistant", " \n"), (1, 5, "user", "Hello"),
        (2, None, None, None), (2, None, "user", None), (3, 7, "user", "Why? \n"), (3, 8, "assistant", "So."), (None, 2, "user", "Alone!"),
        (4, 0, "user", "long " * 100_000), (4, 1, "assistant", "Yes."),
    ]
    docs = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in cv.audited(docs).collect()} == {
        (1, 2, 1, 2, 1, 1, 12, "KKDDDI"), (2, 0, 2, 0, 0, 1, 6, "DD"), (3, 0, 0, 0, 0, 0, 0, "KK"),
        (None, 0, 0, 0, 0, 0, 2, "KI"), (4, 0, 0, 0, 1, 0, 1, "KK"),
    }


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert cv.audited(empty).count() == 0 and cv.repaired(empty, cv.audited(empty)).count() == 0
