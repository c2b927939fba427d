"""Load check over the input folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import SCHEMAS, read_table


def input_row_counts(spark: SparkSession, folder: str,
                     tables: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Row count of every input table, repeated rows and NULLs included.

    A count needs no column values, so each scan reads only row-group
    metadata and the counts run as one job.
    """
    counts = [read_table(spark, folder, t).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit(t).alias("table_name"), "n") for t in tables]
    return reduce(DataFrame.unionByName, counts)


INPUT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n FROM {t}" for t in SCHEMAS)
