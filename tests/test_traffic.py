"""The daily traffic report, fed with log files in several runs."""

from pyspark.sql import functions as F

from quarry.plans.traffic import REQUESTS, changed_days, update_daily_traffic
from quarry.session import fresh_folder

# Log lines made up for the test.
LINES = [
    (1, "a.log", 'x.y.z - - [01/Jan/2024:23:00:00 -0500] "GET /p?q=1 HTTP/1.1" 200 12'),
    (2, "a.log", 'x.y.z - - [01/Jan/2024:10:00:00 +0000] "GET /p HTTP/1.1" 503 12'),
    (3, "b.log", 'x.y.w - - [02/Jan/2024:10:00:00 +0000] "GET /p&r HTTP/1.1" 200 12'),
    (4, "b.log", 'localhost - - [02/Jan/2024:11:00:00 +0000] "GET /p HTTP/1.1" 200 12'),
    (5, "c.log", "# no request"),
]
WANTED = [("2024-01-01", "/p", 1, 1, 1), ("2024-01-02", "/p", 3, 2, 0)]


def _report(spark, runs):
    table = fresh_folder(spark, "traffic-test")
    for files in runs:
        rows = [r for r in LINES if r[1][0] in files]
        lines = spark.createDataFrame(rows, "line_id long, file_name string, value string")
        report = update_daily_traffic(lines, table)
    return sorted((str(r.day), *r[1:]) for r in report.collect())


def test_result_does_not_depend_on_the_runs(spark):
    assert _report(spark, ["abc"]) == WANTED
    assert _report(spark, ["c", "b", "ab", "abc"]) == WANTED


def test_requests_without_a_readable_day_are_counted(spark):
    # Made up for the test: no month is called Foo.
    line = 'x.y.z - - [01/Foo/2024:10:00:00 +0000] "GET /p HTTP/1.1" 200 12'
    table = fresh_folder(spark, "traffic-test")
    for n in (1, 2):
        lines = spark.createDataFrame([(n, f"{n}.log", line)], "line_id long, file_name string, value string")
        report = update_daily_traffic(lines, table)
    assert [tuple(r) for r in report.collect()] == [(None, "/p", 2, 1, 0)]


def test_no_files_give_an_empty_report(spark):
    assert _report(spark, [""]) == []


def test_only_changed_days_are_read(spark):
    table = fresh_folder(spark, "traffic-test")
    for files in ("a", "b"):
        rows = [r for r in LINES if r[1][0] in files]
        update_daily_traffic(spark.createDataFrame(rows, "line_id long, file_name string, value string"), table)
    requests = spark.read.schema(REQUESTS).parquet(f"{table}/requests")
    runs = {r["run"]: r["days"] for r in requests.groupBy("run").agg(F.countDistinct("day").alias("days")).collect()}
    last = next(run for run, days in runs.items() if days == 1)
    found = requests.join(changed_days(requests, last), "day", "left_semi")
    assert {str(r["day"]) for r in found.collect()} == {"2024-01-02"}
    assert "dynamicpruning" in found._jdf.queryExecution().toString().lower()
