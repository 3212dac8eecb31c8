"""Hard negatives against a comparison of all vectors, with odd rows, ties and copies."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyledger.llm import hard_negatives as mining

SCHEMA = "id long, label int, vector array<float>, anchor_id string"


def compared(rows, positives=5, negatives=5):
    """Every row's score with every anchor, in Python's whole numbers."""
    good = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in good:
        if a % 10:
            continue
        label, vector = good[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in good.items() if i != a)
        for p, i in [(-s, i) for s, i in scores if good[i][0] == label][:positives]:
            near = [(-s, j) for s, j in scores if good[j][0] != label and 80 * p <= -100 * s <= 100 * p][:negatives]
            out |= {(a, i, rank, j, p, n) for rank, (n, j) in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented vectors: loose ones, tight groups over several labels, many copies, and rows that can't be scored."""
    r = random.Random(5)
    vector = lambda: [r.gauss(0, 0.4) for _ in range(8)]
    centres = [vector() for _ in range(6)]
    out = [(k, r.randrange(4), vector()) for k in range(300)]
    out += [(k, r.randrange(4), [x + r.gauss(0, 0.03) for x in centres[k % 6]]) for k in range(300, 700)]
    out += [(k, k % 3, centres[0]) for k in range(700, 900)] + [(k, 1, [0.0] * 8) for k in range(900, 912)]
    out += [(920, None, vector()), (930, 1, None), (940, 1, [None, *vector()[1:]]), (950, 1, [math.nan, *vector()[1:]]), (960, 2, [math.inf, *vector()[1:]])]
    return [(*x, "clash") for x in out] + [(None, 1, vector(), "clash")]


@pytest.mark.parametrize("tile,block", [(256, 1 << 20), (16, 1 << 10)])
def test_negatives_equal_a_comparison_of_all(spark, rows, monkeypatch, tile, block):
    monkeypatch.setattr(mining, "TILE", tile)
    monkeypatch.setattr(mining, "BLOCK_VALUES", block)
    monkeypatch.setattr(mining, "ANCHOR_VALUES", block // 4)
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mining.hard_negatives(df.union(df.limit(50)), F.col("id") % 10 == 0).collect()
    want = compared(rows)
    assert len(got) == len(want) > 1000 and set(map(tuple, got)) == want


def test_bounds_hold_every_score_and_rule_tiles_out(rows):
    r = np.random.default_rng(1)
    centres = r.normal(size=(12, 16))
    x = np.floor(256 * (centres[np.arange(1200) % 12] + r.normal(0, 0.02, (1200, 16))))
    length = np.sqrt((x * x).sum(1))
    angles = mining._angles(x, length, x[:12] / length[:12, None])
    ruled_out = 0
    for first in range(12):
        tile = np.arange(first, 1200, 12)
        least, most = mining._score_bounds(angles, length, angles[tile], length[tile])
        scores = x @ x[tile].T
        assert (least <= scores.min(1)).all() and (scores.max(1) <= most).all()
        ruled_out += (most < 0.8 * length**2).mean() / 12
    assert ruled_out > 0.5


def test_large_components_score_exactly_and_empty_tables_give_nothing(spark):
    rows = [(0, 1, [3e6, 1.0], ""), (1, 1, [3e6, 0.5], ""), (2, 2, [3e6, 0.25], ""), (3, 2, [2.5e6, 7.0], ""), (4, 2, [1e30, 0.0], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {tuple(r) for r in mining.hard_negatives(df, F.col("id") % 10 == 0).collect()} == compared(rows[:4])
    assert mining.hard_negatives(df.limit(0), F.col("id") % 10 == 0).count() == 0
    assert mining.hard_negatives(df, F.col("id") < 0).count() == 0
