"""Tables that keep one row per key while batches of newer rows arrive.

Rows are dealt into buckets by a hash of their key.  A batch reads and rewrites only the
buckets that its keys fall in.  Every bucket has two places, ``slot`` 0 and 1: a batch writes
the one not in use and then, in one small file, says which place of each bucket holds.  So
readers and replays after a failure always find a complete table, and a bucket never takes
more than twice its size.  That file has two places of its own, used in turn.

A reader should be done before the second batch after the one it reads, as that batch may
write to the same places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

BUCKETS = 64
IN_USE = "bucket int, slot int, change bigint"


def _in_use(spark: SparkSession, table: str) -> list[tuple[int, int, int]]:
    """(bucket, slot, change) of every filled bucket after the latest change."""
    # Two changes at most, with a row for each bucket.
    rows = spark.read.schema(IN_USE).parquet(*[f"{table}/in_use/turn={t}" for t in (0, 1)]).collect()
    latest = max((r["change"] for r in rows), default=None)
    return [tuple(r) for r in rows if r["change"] == latest]


def _read(spark: SparkSession, table: str, schema: str, places: list[tuple]) -> DataFrame:
    if not places:
        return spark.createDataFrame([], schema)
    folders = [f"{table}/rows/slot={slot}/bucket={bucket}" for bucket, slot, _ in places]
    return spark.read.schema(schema).parquet(*folders)


def create(spark: SparkSession, table: str) -> None:
    """An empty table in folder ``table``, unless there is one."""
    for turn in (0, 1):
        (spark.createDataFrame([], IN_USE).write.mode("ignore").parquet(f"{table}/in_use/turn={turn}"))


def read(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of the table after the latest batch."""
    return _read(spark, table, schema, _in_use(spark, table))


def upsert(batch: DataFrame, table: str, key: Sequence[str], newest: Sequence[str],
           buckets: int = BUCKETS) -> None:
    """Take ``batch`` into a table made by ``create``; of each key the row with the largest ``newest`` stays.

    Taking the same rows in again changes nothing.  ``buckets`` must not change later.
    """
    spark = batch.sparkSession
    checkpoint_root(spark)
    rest = [c for c in batch.columns if c not in key and c not in newest]
    order = F.struct(*newest, *rest)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in batch.schema)

    def one_per_key(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.max(order).alias("row")).select(*key, "row.*")

    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    # The batch may be expensive to compute, and is read twice.
    arrived = one_per_key(batch).withColumn("bucket", bucket).checkpoint()
    touched = {r[0] for r in arrived.select("bucket").distinct().collect()}
    if not touched:
        return
    before = _in_use(spark, table)
    change = 1 + max((c for *_, c in before), default=-1)
    old = _read(spark, table, schema, [p for p in before if p[0] in touched])
    slots = {b: slot for b, slot, _ in before}
    free = {b: 1 - slots.get(b, 1) for b in touched}
    slot = F.element_at(F.create_map(*[F.lit(x) for pair in free.items() for x in pair]), F.col("bucket"))
    merged = one_per_key(arrived.drop("bucket").unionByName(old)).withColumn("bucket", bucket)
    (merged.withColumn("slot", slot).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("slot", "bucket").parquet(f"{table}/rows"))
    now = [(b, s, change) for b, s in (slots | free).items()]
    (spark.createDataFrame(now, IN_USE).coalesce(1).write.mode("overwrite")
     .parquet(f"{table}/in_use/turn={change % 2}"))
