"""A report of page traffic per day that grows as log files arrive.

The report lives in a folder with three tables:

* ``requests``: what each log file adds to a day, page and host, partitioned by run and day;
* ``report``: the result, partitioned by day;
* ``files``: the log files taken in, and by which run.

A run reads only files that are not listed yet.  Of the requests and the report it
reads and rewrites only the days they add to, however long the history is.  It lists
its files last, so a run that stops midway leaves nothing that counts, and the next
run takes its files in again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import logs
from quarry.session import checkpoint_root

FILES = "file_name string, run string"
REQUESTS = ("file_name string, page string, host string, requests bigint, errors bigint, "
            "run string, day string")
# The partition of requests whose time names no day; a NULL would match no other.
NO_DAY = "none"
REPORT = "page string, requests bigint, hosts bigint, errors bigint, day date"


def page_requests(lines: DataFrame) -> DataFrame:
    """Valid requests and server errors per log file, day (UTC), page and host.

    A page is an endpoint without its parameters, which begin at '?' or '&'.
    """
    timed = logs.with_event_time(
        logs.parse_access_log(lines, keep=("file_name",)).filter(logs.valid_line()))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    page = F.regexp_extract("endpoint", "^[^?&]*", 0)
    return timed.groupBy("file_name", page.alias("page"), "host", day.alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") >= 500).alias("errors"))


def changed_days(requests: DataFrame, run: str) -> DataFrame:
    """The days that ``run`` adds to.

    They are few (a calendar's days at most), so they are broadcast; Spark then opens only
    these days' partitions.
    """
    return F.broadcast(requests.filter(F.col("run") == run).select("day").distinct())


def update_daily_traffic(lines: DataFrame, table: str) -> DataFrame:
    """Take the log files of ``lines`` into the report in folder ``table``; return the report.

    ``lines`` holds whole files (line_id, file_name, value).  Files taken in
    before are skipped.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    spark.createDataFrame([], FILES).write.mode("ignore").parquet(f"{table}/files")
    (spark.createDataFrame([], REQUESTS).write.mode("ignore").partitionBy("run", "day")
     .parquet(f"{table}/requests"))
    run = f"run-{uuid.uuid4().hex}"
    taken = spark.read.schema(FILES).parquet(f"{table}/files")
    new = lines.join(taken, "file_name", "left_anti")
    arrived = new.select("file_name", F.lit(run).alias("run")).distinct().checkpoint()

    (page_requests(new).withColumn("run", F.lit(run))
     .withColumn("day", F.coalesce(F.col("day").cast("string"), F.lit(NO_DAY))).hint("rebalance", "day")
     .write.mode("append").partitionBy("run", "day").parquet(f"{table}/requests"))
    requests = spark.read.schema(REQUESTS).parquet(f"{table}/requests")
    per_host = (requests.join(changed_days(requests, run), "day", "left_semi")
                .join(taken.unionByName(arrived), ["run", "file_name"], "left_semi")
                .groupBy("day", "page", "host")
                .agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors")))
    report = per_host.groupBy("day", "page").agg(
        F.sum("requests").alias("requests"), F.count(F.nullif("host", F.lit(""))).alias("hosts"),
        F.sum("errors").alias("errors")).withColumn("day", F.nullif("day", F.lit(NO_DAY)).cast("date"))
    (report.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{table}/report"))
    arrived.write.mode("append").parquet(f"{table}/files")
    return (spark.read.schema(REPORT).parquet(f"{table}/report")
            .select("day", "page", "requests", "hosts", "errors"))
