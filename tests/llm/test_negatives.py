"""Hard negatives against a plain search over all pairs, on made-up vectors with ties, gaps and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from siting.llm.hard_negatives import exact_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, other string"


def _mine_plainly(rows, anchors, positives=5, negatives=5):
    sound = {
        r[0]: (r[2], [math.floor(256 * float(np.float32(x))) for x in r[1]])
        for r in rows
        if None not in r[:3] and None not in r[1] and all(map(math.isfinite, r[1]))
    }
    out = []
    for a in (i for i in sound if anchors(i)):
        label, vector = sound[a]
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in sound.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        same = [i for i in best if sound[i][0] == label][:positives]
        for p in same:
            window = [i for i in best if sound[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(window[:negatives])]
    return sorted(out)


def _vectors(n, rng, size=6, spread=0.2):
    """Made-up vectors around three directions, a third of them equal, so that scores tie often."""
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(3)]
    for i in range(n):
        centre = rng.choice(centres)
        yield i, centre if i % 3 == 0 else [x + rng.gauss(0, spread) for x in centre], rng.randrange(3), "x"


@pytest.mark.parametrize("seed", range(3))
def test_equals_search_over_all_pairs(spark, seed):
    rows = list(_vectors(4000 if seed == 0 else 300, random.Random(seed)))
    rows += [(9000, None, 1, None), (9010, [1.0, None], 1, None), (9020, [math.nan, 1.0], 1, None), (9030, [math.inf], 1, None),
             (9040, [1.0], None, None), (None, [1.0], 1, None), (9050, [], 1, None), (9060, [0.5, 0.25], 2, None), rows[10]]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == _mine_plainly(rows, lambda i: i % 10 == 0)


def test_few_rows(spark):
    anchor = F.lit(True)
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), anchor).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA), anchor).count() == 0
    rows = [(1, [1.0], 1, ""), (2, [1.0], 1, ""), (3, [0.9], 2, "")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), anchor).collect()
    assert sorted(tuple(r) for r in got) == _mine_plainly(rows, lambda i: True) != []


def test_products_are_exact():
    rng = random.Random(1)
    for top in (2**8, 2**20, 2**30):
        a, b = (np.array([[float(rng.randrange(-top, top)) for _ in range(8)] for _ in range(5)]) for _ in range(2))
        wanted = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
        assert exact_products(a, b).tolist() == wanted
