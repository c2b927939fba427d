"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def expected(rows, every, k=5, m=3):
    whole = {i: ([int(np.floor(256 * float(np.float32(x)))) for x in v], label) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for a, (av, al) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(av, v)), i, label) for i, (v, label) in whole.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == al][:k]:
            fits = [(s, j) for s, j, label in scored if label != al and 50 * -p <= 100 * -s <= 95 * -p]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j) in enumerate(fits[:m], 1)]
    return sorted(out)


def mined(spark, rows, every, schema=SCHEMA):
    df = spark.createDataFrame(rows, schema)
    return sorted(map(tuple, negatives.hard_negatives(df, F.col("vec_id") % every == 0).collect()))


@pytest.mark.parametrize("width", [3, 64, 100])
def test_same_as_all_pairs(spark, monkeypatch, width):
    monkeypatch.setattr(negatives, "PART_ROWS", 60)
    monkeypatch.setattr(negatives, "PART_ANCHORS", 20)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", 7)
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(6, width))
    rows = [(i, (centres[i % 6] + rng.normal(size=width)).tolist(), int(i % 4)) for i in range(200)]
    # Many equal scores.
    rows += [(200 + i, rows[i % 5][1], 3) for i in range(60)]
    want = expected(rows, 5)
    assert want and mined(spark, rows, 5) == want


def test_rows_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.8, 0.0], 2), (3, [0.8, None], 2), (4, None, 2),
            (5, [nan, 1.0], 2), (6, [inf, 1.0], 2), (7, [0.8, 0.0], None), (8, [0.0, 0.0], 2), (9, [], 3),
            (10, [0.7], 3)]
    assert mined(spark, rows, 50) == expected(rows, 50) != []


def test_repeated_ids_count_once(spark):
    rows = [(0, [1.0], 1), (0, [1.0], 1), (1, [1.0], 1), (1, [1.0], 1), (2, [0.8], 2), (2, [0.9], 2), (None, [0.9], 2)]
    assert mined(spark, rows, 50) == [(0, 1, 1, 2, 65536, 256 * 204)]


def test_empty_table_and_no_anchors(spark):
    assert mined(spark, [], 50) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)], 50) == []


def test_intervals_hold_every_score():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, size=(80, 100))
    vectors[3] = 0
    size = 128
    turned = np.pad(vectors, ((0, 0), (0, 28))) @ negatives.rotation(size)
    length = np.linalg.norm(turned, axis=1)
    aligned = np.abs(turned).sum(axis=1) / np.maximum(length, 1e-300) / size**0.5
    codes = np.packbits(turned > 0, axis=1).view(np.uint64)
    low, high = negatives.intervals(vectors[:30], codes, length, aligned)
    scores = vectors[:30] @ vectors.T
    assert (low <= scores).all() and (scores <= high).all()
    # A code of one bit leaves out about 0.6 of a vector's length.
    assert (high - low).mean() < 1.3 * (length[:30, None] * length).mean()
