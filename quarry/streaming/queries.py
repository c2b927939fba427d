"""Streaming queries.

``run_until_caught_up`` starts a query with the ``availableNow`` trigger:
it processes every file present when it starts, in as many micro-batches
as ``maxFilesPerTrigger`` allows, and stops.  Starting it again on the same
checkpoint processes only files that arrived since.  The same query started
with a processing-time trigger runs continuously.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.operators.ordering import with_position
from quarry.session import fresh_folder
from quarry.streaming import upserts


def status_counts(lines: DataFrame) -> DataFrame:
    """Running count of lines per HTTP status (NULL for lines without one)."""
    parsed = logs.parse_access_log(lines, keep=())
    return parsed.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def movie_counts(ratings: DataFrame) -> DataFrame:
    """Running number of rating rows per movie."""
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def server_health(lines: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Requests, errors and bytes of every server in each ten minutes of the log's own time.

    ``lines`` are (server, value).  ``alert`` marks intervals in which more than ``max_share``
    of the requests failed.  Lines count however late they are, so no total is ever closed.
    """
    timed = logs.with_event_time(logs.parse_access_log(lines, keep=("server",)).filter(logs.valid_line()))
    interval = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 600) * 600)
    totals = timed.groupBy("server", interval.alias("interval_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"),
        F.coalesce(F.sum("content_size"), F.lit(0)).alias("bytes_sent"))
    return totals.withColumn("alert", F.col("errors") / F.col("requests") > max_share)


def processing_time_windows(lines: DataFrame, size: str = "30 seconds",
                            slide: str = "10 seconds") -> DataFrame:
    """Requests per endpoint in sliding windows of processing time.

    Each line is stamped with the time its micro-batch runs, so results
    depend on when data arrives.  Ranking all windows by count takes the whole
    result after each trigger: complete mode, with ``ranked_windows``.
    """
    stamped = (logs.parse_access_log(lines, keep=())
               .withColumn("event_time", F.current_timestamp()))
    return logs.window_counts(stamped, "event_time", size, slide)


def ranked_windows(counts: DataFrame) -> DataFrame:
    """Window counts with their ``position``, busiest first."""
    return with_position(counts, [F.desc("n"), "window_start", "endpoint"])


def watermarked_windows(lines: DataFrame, lateness: str = "2 hours",
                        size: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Requests per endpoint in sliding windows of each line's own time.

    The watermark trails the latest event time seen by ``lateness``; a
    window is emitted once, in append mode, when the watermark passes its
    end, and its state is then dropped.  Lines later than the watermark are
    ignored.
    """
    parsed = logs.parse_access_log(lines, keep=())
    timed = logs.with_event_time(parsed.filter(F.col("timestamp") != ""))
    timed = timed.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)
    counts = (timed.groupBy(F.window("event_time", size, slide).alias("w"), "endpoint")
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "endpoint", "n")


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Parsed fields of every line, with its id and file name."""
    return logs.parse_access_log(lines, keep=("line_id", "file_name")).select(
        "line_id", "file_name", *logs.PARSED)


def run_until_caught_up(df: DataFrame, name: str, checkpoint: str | None = None,
                        mode: str = "complete", sink: str = "table", path: str | None = None,
                        finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Run ``df`` over every file available now, under query name ``name``.

    Sinks:

    * ``"table"``: after every trigger the whole result (complete mode), passed
      through ``finish`` if given, replaces the result before the last one under
      ``path``.  ``read_latest`` reads the newest, so a reader finds a complete
      result while the next one is written.
    * ``"parquet"``: appends new rows to ``path``; the sink's own commit log
      makes each row appear exactly once across restarts.
    """
    spark = df.sparkSession
    location = checkpoint or fresh_folder(spark, f"stream-{name}")
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", location)
              .trigger(availableNow=True))
    if sink == "table":
        def save(batch: DataFrame, batch_id: int) -> None:
            result = finish(batch) if finish else batch
            (result.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .parquet(f"{path}/turn={batch_id % 2}"))
        query = writer.foreachBatch(save).start()
    else:
        query = writer.format(sink).option("path", path).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result that a ``"table"`` sink wrote under ``path``."""
    results = spark.read.parquet(path)
    newest = results.agg(F.max("batch_id")).first()[0]
    return results.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id", "turn")


def run_upserts(rows: DataFrame, name: str, table: str, key: Sequence[str], newest: Sequence[str],
                checkpoint: str | None = None) -> None:
    """Keep ``table`` at one row per ``key``, that with the largest ``newest``, as rows arrive.

    ``rows`` is a stream of rows, or of totals that only grow (update mode).  Each batch
    rewrites only the parts of the table that its keys fall in (``upserts``).
    """
    spark = rows.sparkSession
    upserts.create(spark, table)
    query = (rows.writeStream.queryName(name).outputMode("update")
             .option("checkpointLocation", checkpoint or fresh_folder(spark, f"stream-{name}"))
             .trigger(availableNow=True)
             .foreachBatch(lambda batch, _: upserts.upsert(batch, table, key, newest)).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_closed_window_ranking(lines: DataFrame, name: str, path: str,
                              checkpoint: str | None = None, k: int = 10,
                              lateness: str = "2 hours") -> None:
    """Rank the ``k`` busiest endpoints of every sliding window once it closes.

    Window counts come from ``watermarked_windows`` in append mode, so each
    micro-batch holds only windows the watermark has just closed; ranking
    them is ordinary batch work done in ``foreachBatch``.  Each batch's
    ranking replaces the folder ``batch_id=<id>`` under ``path``, so a batch
    replayed after a failure rewrites the same rows instead of adding them.
    """
    spark = lines.sparkSession
    location = checkpoint or fresh_folder(spark, f"stream-{name}")

    def rank(batch: DataFrame, batch_id: int) -> None:
        ranked = logs.top_per_window(batch, k)
        ranked.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    query = (watermarked_windows(lines, lateness).writeStream.queryName(name)
             .outputMode("append").option("checkpointLocation", location)
             .trigger(availableNow=True).foreachBatch(rank).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
