"""Links between vectors against a brute-force version."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from chainlens.llm import similar_vectors as sv

INF, NAN = float("inf"), float("nan")


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 40))
    near = [(c + rng.normal(size=40) * s).tolist() for c in centres for s in (0.05, 0.1, 0.12, 0.14, 0.16, 0.2, 0.3)]
    alone = rng.normal(size=(60, 40)).tolist()
    made = [(i, v, i % 3) for i, v in enumerate(near + alone)]
    n = len(made)
    copies = [(n + i, made[5][1], made[5][2]) for i in range(20)] + [(n + 20, [3.0 * x for x in made[5][1]], made[5][2])]
    odd = [None, [], [0.0] * 40, [None] + [1.0] * 39, [NAN] + [1.0] * 39, [INF] + [1.0] * 39, [1e-30] * 40, [2e-30] * 40, [1e30] * 39]
    return made + copies + [(n + 30 + i, v, 1) for i, v in enumerate(odd)] + [(n + 50, near[0], None), (None, near[1], 1), made[8]]


def brute_force(rows: list[tuple], least: float) -> Counter:
    usable = lambda v, l: l is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    unit = [np.array(v) / np.linalg.norm(v) if usable(v, l) else None for _, v, l in rows]
    links = {
        i: [
            j
            for j, y in enumerate(unit)
            if i != j and x is not None and y is not None and len(x) == len(y) and rows[i][2] == rows[j][2] and x @ y >= least
        ]
        for i, x in enumerate(unit)
    }
    found = Counter()
    for i, (vec_id, _, _) in enumerate(rows):
        seen, waiting = {i}, [i]
        while waiting:
            new = set(links[waiting.pop()]) - seen
            seen |= new
            waiting += new
        component = min((rows[j][0] for j in seen), key=lambda x: (x is not None, x))
        found[vec_id, len(links[i]), component, vec_id == component] += 1
    return found


@pytest.mark.parametrize("meet", [20_000, 5])
@pytest.mark.parametrize("least", [0.98, 0.9])
def test_similar_vectors(spark, rows, meet, least, monkeypatch):
    monkeypatch.setattr(sv, "MEET", meet)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, label int, copies int, node string")
    found = sv.similar_vectors(table.repartition(3), least).collect()
    assert Counter(tuple(r) for r in found) == brute_force(rows, least)


def test_empty_table(spark):
    assert sv.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
