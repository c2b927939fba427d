"""Access-log jobs against SQL run by DuckDB and exact counterparts of the estimates."""

import math

import pytest

from quarry.plans import logs
from tests.oracle import check_against_sql, duck_rows

CASES = [
    (logs.parse_access_log, logs.PARSE_ACCESS_LOG_SQL),
    (logs.access_log_quarantine, logs.ACCESS_LOG_QUARANTINE_SQL),
    (logs.endpoint_window_counts, logs.ENDPOINT_WINDOW_COUNTS_SQL),
    (logs.top_endpoints_per_window, logs.TOP_ENDPOINTS_PER_WINDOW_SQL),
    (logs.visitor_sessions, logs.VISITOR_SESSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


def test_distinct_hosts_within_five_percent(spark, sf_dir, duck):
    got = {r.endpoint: (r.requests, r.hosts)
           for r in logs.approx_distinct_hosts_per_endpoint(spark, sf_dir).collect()}
    exact = {e: (n, h) for e, n, h in duck_rows(duck, logs.EXACT_DISTINCT_HOSTS_SQL)}
    assert got.keys() == exact.keys() and exact
    for endpoint, (n, h) in exact.items():
        assert got[endpoint][0] == n
        assert abs(got[endpoint][1] - h) <= 0.05 * h


def test_size_quantiles_within_rank_error(spark, sf_dir, duck):
    got = {r.endpoint: r for r in logs.approx_content_size_quantiles(spark, sf_dir).collect()}
    sizes = {e: list(s) for e, s in duck_rows(duck, logs.CONTENT_SIZES_SQL)}
    assert got.keys() == sizes.keys() and sizes
    for endpoint, values in sizes.items():
        m = len(values)
        row = got[endpoint]
        assert row.sizes_counted == m
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * m)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m + 1


def test_parse_made_up_lines(spark):
    from quarry.operators.logs import parse_access_log
    # Log lines made up for the test: a full line, a dotless host with a
    # positive offset, no protocol and a '-' size, an empty and a comment line.
    lines = spark.createDataFrame([
        (1, 'a.b.c - - [01/Jan/2024:00:00:07 -0500] "GET /x HTTP/1.1" 200 12'),
        (2, 'localhost - - [01/Jan/2024:00:00:07 +0100] "get /y" 404 -'),
        (3, ''), (4, '# comment'),
    ], "line_id long, value string")
    rows = {r.line_id: r for r in parse_access_log(lines).collect()}
    assert (rows[1].host, rows[1].method, rows[1].endpoint, rows[1].protocol,
            rows[1].status, rows[1].content_size) == ("a.b.c", "GET", "/x", "HTTP/1.1", 200, 12)
    assert (rows[2].host, rows[2].timestamp, rows[2].method, rows[2].protocol,
            rows[2].status, rows[2].content_size) == (
        "", "01/Jan/2024:00:00:07 +0100", "get", "", 404, None)
    assert (rows[3].host, rows[3].status, rows[3].content_size) == ("", None, None)
