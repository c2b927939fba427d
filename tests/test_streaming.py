"""Streaming queries over raw log files arriving in a folder."""

import os

from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming import queries, sources
from tests.oracle import check_against_sql

STATUS_COUNTS_SQL = r"""
SELECT TRY_CAST(regexp_extract(value, '\s(\d{3})\s', 1) AS INTEGER) AS status, count(*) AS n
FROM log_lines GROUP BY 1
"""


def test_text_log_stream_counts_survive_a_restart(spark, sf_dir, scratch, duck):
    root = os.path.join(scratch, "text-log-stream")
    incoming, out, checkpoint = root + "/incoming", root + "/out", root + "/checkpoint"
    lines = read_table(spark, sf_dir, "log_lines")
    first_half = F.col("line_id") % 2 == 0
    for part, cond in enumerate([first_half, ~first_half]):
        (lines.filter(cond).select("value").coalesce(2)
         .write.text(f"{incoming}/round-{part}"))
        stream = sources.log_text_stream(spark, incoming + "/*")
        queries.run_until_caught_up(queries.status_counts(stream), "text_status_counts",
                                    checkpoint, mode="complete", sink="table", path=out)
    check_against_sql(queries.read_latest(spark, out), duck, STATUS_COUNTS_SQL)
