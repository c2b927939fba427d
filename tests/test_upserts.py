"""Keyed tables fed batch by batch."""

import os
import random

from quarry.session import fresh_folder
from quarry.streaming import upserts

SCHEMA = "user long, item long, rating int, at long"


def _table(spark):
    table = fresh_folder(spark, "upserts-test")
    upserts.create(spark, table)
    return table


def _files(table):
    return {os.path.join(folder, name) for folder, _, names in os.walk(table.removeprefix("file:") + "/rows")
            for name in names if name.endswith(".parquet")}


def test_newest_rows_stay_whatever_the_batches(spark):
    draw = random.Random(2)
    rows = [(draw.randrange(30), draw.randrange(4), draw.randrange(5), draw.randrange(9)) for _ in range(400)]
    want = {}
    for user, item, rating, at in rows:
        want[user, item] = max(want.get((user, item), (-1, -1)), (at, rating))
    table = _table(spark)
    for start, end in ((0, 100), (100, 250), (50, 180), (250, 250), (250, 400)):
        upserts.upsert(spark.createDataFrame(rows[start:end], SCHEMA), table, ["user", "item"], ["at", "rating"], 8)
    got = {(r.user, r.item): (r.at, r.rating) for r in upserts.read(spark, table, SCHEMA).collect()}
    assert got == want
    # Two places for each bucket and no more.
    places = {os.path.dirname(f) for f in _files(table)}
    assert 8 < len(places) <= 16


def test_a_batch_rewrites_only_the_buckets_it_touches(spark):
    table = _table(spark)
    all_users = spark.createDataFrame([(u, 1, 3, 1) for u in range(200)], SCHEMA)
    upserts.upsert(all_users, table, ["user"], ["at"], 16)
    before = _files(table)
    assert len(before) == 16
    upserts.upsert(all_users.filter("user = 7").withColumn("at", all_users["at"] + 1), table, ["user"], ["at"], 16)
    after = _files(table)
    assert before <= after and len(after - before) == 1
    assert upserts.read(spark, table, SCHEMA).count() == 200


def test_a_batch_that_stopped_halfway_changes_nothing(spark, monkeypatch):
    table = _table(spark)
    first = spark.createDataFrame([(u, 1, 3, 1) for u in range(50)], SCHEMA)
    later = spark.createDataFrame([(u, 1, 5, 2) for u in range(25)], SCHEMA)
    upserts.upsert(first, table, ["user"], ["at"], 4)
    in_use = upserts._in_use(spark, table)
    upserts.upsert(later, table, ["user"], ["at"], 4)
    # As if the second batch had written its rows, but not which places are in use.
    monkeypatch.setattr(upserts, "_in_use", lambda *_: in_use)
    assert set(map(tuple, upserts.read(spark, table, SCHEMA).collect())) == set(map(tuple, first.collect()))
    upserts.upsert(later, table, ["user"], ["at"], 4)
    monkeypatch.undo()
    got = {r.user: r.rating for r in upserts.read(spark, table, SCHEMA).collect()}
    assert got == {u: 5 if u < 25 else 3 for u in range(50)}


def test_empty_table(spark):
    table = _table(spark)
    assert upserts.read(spark, table, SCHEMA).count() == 0
