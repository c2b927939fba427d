"""PageRank against the exact solution of its equations."""

import numpy as np

from quarry.operators.graph import pagerank


def test_ranks_solve_the_equations(spark):
    rng = np.random.default_rng(3)
    n = 40
    # Vertex 0 takes a third of all links, 30 to 39 give none; some links repeat or are loops.
    links = [(int(a), int(b) if rng.random() > 0.33 else 0)
             for a, b in rng.integers(0, n, (200, 2)) if a < 30]
    matrix = np.zeros((n, n))
    for a, b in set(links):
        if a != b:
            matrix[b, a] = 1
    out = matrix.sum(axis=0)
    matrix = np.where(out > 0, matrix / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    got = pagerank(spark.createDataFrame(links, "src long, dst long"),
                   spark.range(n).union(spark.range(5)))
    ranks = {r.id: r["rank"] for r in got.collect()}
    assert len(ranks) == n
    assert all(abs(ranks[i] - exact[i]) < 1e-3 * exact[i] for i in range(n))


def test_slowly_settling_ranks_take_few_rounds(spark):
    """Ranks of a hub and its leaves swing to and fro, and plain rounds need about 60."""
    leaves = 20
    links = [pair for i in range(1, leaves + 1) for pair in ((0, i), (i, 0))]
    got = pagerank(spark.createDataFrame(links, "src long, dst long"), spark.range(leaves + 1), max_rounds=30)
    hub = (0.15 / (leaves + 1) + 0.85 * leaves * 0.15 / (leaves + 1)) / (1 - 0.85 ** 2)
    ranks = {r.id: r["rank"] for r in got.collect()}
    assert abs(ranks[0] - hub) < 1e-4 * hub
    assert all(abs(ranks[i] - (1 - hub) / leaves) < 1e-4 * ranks[i] for i in range(1, leaves + 1))


def test_no_vertices(spark):
    none = spark.createDataFrame([], "src long, dst long")
    assert pagerank(none, spark.range(0)).count() == 0
