"""Plain-text sources: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One ``value`` row per line of the files at ``path`` (any Spark URI).

    With ``with_file`` a ``file_name`` column names the file each line came
    from, taken from the scan's own metadata.
    """
    df = spark.read.text(path)
    if with_file:
        df = df.select("value", F.col("_metadata.file_path").alias("file_name"))
    return df


def read_numbered_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """Lines with a ``line_id`` giving their order within the input.

    Ids come from ``monotonically_increasing_id`` over the scan: increasing
    in file and line order, unique, but not consecutive; they are the same
    whenever the same files are scanned.  With ``with_file`` the name of the
    file each line came from is kept as ``file_name``.
    """
    df = spark.read.text(path)
    cols = [F.monotonically_increasing_id().alias("line_id")]
    if with_file:
        cols.append(F.col("_metadata.file_name").alias("file_name"))
    return df.select(*cols, "value")
