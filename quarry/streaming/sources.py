"""Streaming sources: folders that receive new files over time."""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import LOG_LINES, RATINGS


def _reader(spark: SparkSession, max_files: int | None):
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def log_line_stream(spark: SparkSession, folder: str,
                    max_files: int | None = None) -> DataFrame:
    """Parquet files of log lines (line_id, file_name, value) arriving in ``folder``.

    Files are taken oldest first; ``max_files`` limits how many one
    micro-batch reads.  Sub-folders named ``file_name=...`` are read as
    that column.
    """
    return _reader(spark, max_files).schema(LOG_LINES).parquet(folder)


def log_text_stream(spark: SparkSession, folder: str,
                    max_files: int | None = None) -> DataFrame:
    """Raw log files (one line per row) arriving in ``folder``, with their file name."""
    return (_reader(spark, max_files).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file_name")))


def log_tree_stream(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """(server, value): lines of raw log files arriving anywhere below the folder ``root``.

    ``server`` is the file's folder relative to ``root``, '' for files in ``root`` itself.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # What stands before the path in a file's address differs between file systems.
    top = F.lit(unquote(urlparse(root).path).rstrip("/") + "/")
    below = F.substr(path, F.instr(path, top) + F.length(top))
    return (_reader(spark, max_files).option("recursiveFileLookup", True).text(root)
            .select(F.regexp_extract(below, "^(.*)/[^/]*$", 1).alias("server"), "value"))


def rating_stream(spark: SparkSession, folder: str,
                  max_files: int | None = None) -> DataFrame:
    """Parquet files of rating rows arriving in ``folder``."""
    return _reader(spark, max_files).schema(RATINGS).parquet(folder)
