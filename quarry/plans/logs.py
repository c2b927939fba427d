"""Batch jobs over web-server access logs (``log_lines``).

Each row of ``log_lines`` is one line of a log file: ``line_id`` gives
arrival order and ``file_name`` the file that delivered it.  Lines are
mostly Common Log Format, with empty, comment and free-text lines mixed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.session import fresh_folder
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    """The log files as lines of text, with their id and file name."""
    return read_table(spark, folder, "log_lines")


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every line split into its seven fields; no line is dropped."""
    return logs.parse_access_log(_lines(spark, folder))


def access_log_quarantine(spark: SparkSession, folder: str,
                          out_dir: str | None = None) -> DataFrame:
    """Typed rows with event times for valid lines; malformed lines set aside.

    Valid rows are written as a parquet table under ``out_dir/valid`` and
    the other lines (line_id, file_name, value) under ``out_dir/quarantine``.
    Each is written once, straight from the log lines.
    """
    parsed = logs.parse_access_log(_lines(spark, folder),
                                   keep=("line_id", "file_name", "value"))
    flagged = logs.with_event_time(parsed).withColumn(
        "valid", F.coalesce(logs.valid_line(), F.lit(False)))
    path = out_dir or fresh_folder(spark, "access-log")
    (flagged.filter(~F.col("valid")).select("line_id", "file_name", "value")
     .write.mode("errorifexists").parquet(path + "/quarantine"))
    (flagged.filter(F.col("valid"))
     .select("line_id", "file_name", "host", "event_time", "method", "endpoint",
             "protocol", "status", "content_size")
     .write.mode("errorifexists").parquet(path + "/valid"))
    return spark.read.parquet(path + "/valid")


def endpoint_window_counts(spark: SparkSession, folder: str, size: str = "30 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Requests per endpoint in sliding windows of each line's own time."""
    parsed = logs.parse_access_log(_lines(spark, folder), keep=())
    timed = logs.with_event_time(parsed.filter(F.col("timestamp") != ""))
    return logs.window_counts(timed, "event_time", size, slide)


def top_endpoints_per_window(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest endpoints of every sliding window."""
    return logs.top_per_window(endpoint_window_counts(spark, folder), k)


def approx_distinct_hosts_per_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Exact requests and estimated distinct client hosts per endpoint."""
    return logs.distinct_hosts(logs.parse_access_log(_lines(spark, folder), keep=()))


def approx_content_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of response size per endpoint."""
    return logs.size_quantiles(logs.parse_access_log(_lines(spark, folder), keep=()))


def visitor_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every host: start, end, requests, first and last endpoint."""
    parsed = logs.parse_access_log(_lines(spark, folder))
    known = parsed.filter(logs.valid_line() & (F.col("host") != ""))
    return logs.visits(logs.with_event_time(known), gap_minutes)


_PARSE = r"""
parsed AS (
  SELECT line_id, file_name, value,
         regexp_extract(value, '(^\S+\.[\S+\.]+\S+)\s', 1) AS host,
         regexp_extract(value, '\[(\d{2}/\w{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})]', 1) AS timestamp,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 1) AS method,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 2) AS endpoint,
         regexp_extract(value, '"(\S+)\s(\S+)\s*(\S*)"', 3) AS protocol,
         TRY_CAST(regexp_extract(value, '\s(\d{3})\s', 1) AS INTEGER) AS status,
         TRY_CAST(regexp_extract(value, '\s(\d+)$', 1) AS BIGINT) AS content_size
  FROM log_lines)"""

PARSE_ACCESS_LOG_SQL = f"""
WITH {_PARSE}
SELECT line_id, host, timestamp, method, endpoint, protocol, status, content_size FROM parsed
"""

_TIMED = f"""{_PARSE},
timed AS (
  SELECT *, CAST(strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS event_time
  FROM parsed WHERE timestamp <> '')"""

ACCESS_LOG_QUARANTINE_SQL = f"""
WITH {_TIMED}
SELECT line_id, file_name, host, event_time, method, endpoint, protocol, status, content_size
FROM timed WHERE method <> '' AND endpoint <> '' AND status IS NOT NULL
"""

VISITOR_SESSIONS_SQL = f"""
WITH v AS ({ACCESS_LOG_QUARANTINE_SQL}),
g AS (
  SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM v WHERE host <> '' WINDOW w AS (PARTITION BY host ORDER BY event_time, line_id)),
s AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY host ORDER BY event_time, line_id) AS visit
      FROM g)
SELECT host, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS requests,
       first(endpoint ORDER BY event_time, line_id) AS first_endpoint,
       last(endpoint ORDER BY event_time, line_id) AS last_endpoint
FROM s GROUP BY host, visit
"""

ENDPOINT_WINDOW_COUNTS_SQL = f"""
WITH {_TIMED},
w AS (
  SELECT endpoint,
         to_timestamp(CAST(floor(epoch(event_time) / 10) * 10 AS BIGINT) - o) AS ws
  FROM timed, (SELECT unnest([0, 10, 20]) AS o))
SELECT CAST(ws AS TIMESTAMP) AS window_start, CAST(ws + INTERVAL 30 SECOND AS TIMESTAMP) AS window_end,
       endpoint, count(*) AS n
FROM w GROUP BY ws, endpoint
"""

TOP_ENDPOINTS_PER_WINDOW_SQL = f"""
WITH c AS ({ENDPOINT_WINDOW_COUNTS_SQL}),
r AS (SELECT window_start, endpoint, n,
             CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, endpoint) AS INTEGER)
               AS position FROM c)
SELECT * FROM r WHERE position <= 10
"""

# Exact counterparts of the two estimates, for checking their error bounds.
EXACT_DISTINCT_HOSTS_SQL = f"""
WITH {_PARSE}
SELECT endpoint, count(*) AS requests, count(DISTINCT nullif(host, '')) AS hosts
FROM parsed WHERE endpoint <> '' GROUP BY endpoint
"""

CONTENT_SIZES_SQL = f"""
WITH {_PARSE}
SELECT endpoint, list_sort(list(content_size)) AS sizes
FROM parsed WHERE endpoint <> '' AND content_size IS NOT NULL GROUP BY endpoint
"""
