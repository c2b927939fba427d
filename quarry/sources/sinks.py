"""Sinks: text reports, text part files and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Every row's ``line_col`` as text part files, in no set order."""
    df.select(F.col(line_col).cast("string")).write.mode("errorifexists").text(path)


def write_report(df: DataFrame, path: str, line_col: str = "line",
                 order_col: str = "position", single_file: bool = False) -> None:
    """Lines in ``order_col`` order.

    Part files are range-partitioned on the order, so reading the parts in
    name order gives the lines in order.  ``single_file`` puts the whole
    report in one file, which a single task must write; use it only for
    reports whose size is bounded (a vocabulary, a list of customers).
    """
    lines = df.select(order_col, line_col)
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions(order_col)
    else:
        lines = lines.orderBy(order_col)
    lines.select(F.col(line_col).cast("string")).write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, sort_within: list[str] | None = None,
                partition_by: list[str] | None = None) -> None:
    """Parquet table, optionally sorted within each file and partitioned by folder."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
