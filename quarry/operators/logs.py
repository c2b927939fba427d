"""Access-log operators shared by batch and streaming jobs.

Parsing is one projection of ``regexp_extract`` calls, so it runs inside
whole-stage codegen and applies unchanged to a static table or a stream.
"""

from __future__ import annotations

from pandas import Timedelta
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logs import event_time, parsed_log_columns
from quarry.operators.ordering import top_k_per_group

PARSED = ["host", "timestamp", "method", "endpoint", "protocol", "status", "content_size"]


def parse_access_log(lines: DataFrame, value: str = "value",
                     keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line with the parsed fields; unmatched fields are '' or NULL."""
    kept = [c for c in keep if c in lines.columns]
    return lines.select(*kept, *parsed_log_columns(value))


def valid_line():
    """A line is usable when it has a time, a method, an endpoint and a status."""
    return ((F.col("timestamp") != "") & (F.col("method") != "") &
            (F.col("endpoint") != "") & F.col("status").isNotNull())


def with_event_time(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("event_time", event_time("timestamp"))


def window_counts(timed: DataFrame, time_col: str = "event_time", size: str = "30 seconds",
                  slide: str = "10 seconds", key: str = "endpoint") -> DataFrame:
    """Rows per sliding window and ``key``; each row falls in size/slide windows.

    Where windows are whole numbers of slides long, a table's rows are first counted by slide,
    and the windows add up these counts instead of copying every row into each window.
    """
    timed = timed.filter(F.col(time_col).isNotNull())
    n = F.count(F.lit(1))
    if not timed.isStreaming and Timedelta(size) % Timedelta(slide) == Timedelta(0):
        timed = (timed.groupBy(F.window(time_col, slide).alias("pane"), key).agg(n.alias("n"))
                 .select(F.col("pane.start").alias(time_col), key, "n"))
        n = F.sum("n")
    counts = timed.groupBy(F.window(time_col, size, slide).alias("w"), key).agg(n.alias("n"))
    return counts.select(F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), key, "n")


def top_per_window(counts: DataFrame, k: int = 10, key: str = "endpoint") -> DataFrame:
    """The ``k`` busiest keys of every window (count descending, then key)."""
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc(key)], k)
    return ranked.select("window_start", key, "n", "position")


def distinct_hosts(parsed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact requests and estimated distinct non-empty hosts per non-empty endpoint.

    Uses HyperLogLog sketches (Apache DataSketches) with 2**lg_k buckets:
    relative standard error about 1.04 / sqrt(2**lg_k), 0.8% at the default.
    A sketch stays a short exact list while its group is small and grows to
    its fixed size only for large groups, so many rarely-requested endpoints
    (URLs with query strings) cost little memory.
    """
    host = F.nullif(F.col("host"), F.lit(""))
    return (parsed.filter(F.col("endpoint") != "")
            .groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(host, lg_k))
                 .cast("double").alias("hosts")))


def size_quantiles(parsed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of response size per endpoint.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches after the shuffle; its rank error is at most 1/accuracy of the
    group's size.
    """
    q = F.percentile_approx("content_size", [0.5, 0.95], accuracy)
    return (parsed.filter((F.col("endpoint") != "") & F.col("content_size").isNotNull())
            .groupBy("endpoint")
            .agg(F.count(F.lit(1)).alias("sizes_counted"), q.alias("__q"))
            .select("endpoint", "sizes_counted", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p95")))


def visits(timed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each host's requests grouped into visits that end after ``gap_minutes`` without one.

    Requests of one host within the same slot of ``gap_minutes`` always belong
    together, so they are first merged by an aggregate.  The window that finds
    the gaps then sees one row per slot, however busy the host is.  Requests
    whose time cannot be read form a visit of their own.
    """
    gap = gap_minutes * 60
    place = F.struct("event_time", "line_id", "endpoint")
    slots = (timed.groupBy("host", F.floor(F.unix_seconds("event_time") / gap).alias("slot"))
             .agg(F.min(place).alias("first"), F.max(place).alias("last"),
                  F.count(F.lit(1)).alias("requests")))
    in_order = Window.partitionBy("host").orderBy("slot")
    idle = (F.unix_seconds("first.event_time")
            - F.unix_seconds(F.lag("last.event_time").over(in_order)))
    numbered = (slots.withColumn("starts", F.coalesce(idle > gap, F.lit(True)).cast("int"))
                .withColumn("visit", F.sum("starts").over(in_order)))
    merged = numbered.groupBy("host", "visit").agg(
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.sum("requests").alias("requests"))
    return merged.select("host", F.col("first.event_time").alias("session_start"),
                         F.col("last.event_time").alias("session_end"), "requests",
                         F.col("first.endpoint").alias("first_endpoint"),
                         F.col("last.endpoint").alias("last_endpoint"))
