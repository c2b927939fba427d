"""Top-k operators on a made-up table where one group holds most rows."""

from pyspark.sql import functions as F

from quarry.operators.ordering import top_k, top_k_per_group


def _rows():
    # Made up for the test: group 0 holds 3000 of 3090 rows, with tied values.
    rows = [(0, i % 50, i) for i in range(3000)]
    rows += [(g, (g * 7 + i) % 5, 10000 + g * 100 + i) for g in range(1, 10) for i in range(10)]
    return rows


def test_top_k_per_group_matches_python(spark):
    df = spark.createDataFrame(_rows(), "g int, v int, id int").repartition(6)
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3)
    result = {(r.g, r.position): r.id for r in got.collect()}
    expected = {}
    for g in range(10):
        members = sorted((r for r in _rows() if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        for pos, r in enumerate(members, 1):
            expected[(g, pos)] = r[2]
    assert result == expected


def test_hot_group_is_limited_before_the_shuffle(spark):
    df = spark.createDataFrame(_rows(), "g int, v int, id int").repartition(6)
    got = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_top_k_overall(spark):
    df = spark.createDataFrame(_rows(), "g int, v int, id int").repartition(6)
    got = [(r.id, r.position) for r in top_k(df, [F.desc("v"), F.asc("id")], 4).collect()]
    expected = sorted(_rows(), key=lambda r: (-r[1], r[2]))[:4]
    assert sorted(got, key=lambda t: t[1]) == [(r[2], i) for i, r in enumerate(expected, 1)]
