"""Jobs that write outputs write them in the promised layout and order."""

import glob
import os

from quarry.plans import book, evaluation, purchases


def _lines(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_spend_report_lines_in_position_order(spark, sf_dir, scratch):
    out = os.path.join(scratch, "spend-report")
    rows = purchases.customer_spend_report(spark, sf_dir, out_dir=out).collect()
    expected = [r.line for r in sorted(rows, key=lambda r: r.position)]
    assert _lines(out + "/report") == expected


def test_word_report_is_one_file_in_position_order(spark, sf_dir, scratch):
    out = os.path.join(scratch, "word-report")
    rows = book.word_count_sorted_report(spark, sf_dir, out_dir=out).collect()
    assert len(glob.glob(os.path.join(out, "report", "part-*"))) == 1
    assert _lines(out + "/report") == [r.line for r in sorted(rows, key=lambda r: r.position)]


def test_holdout_folders_sorted_by_user_then_movie(spark, sf_dir, scratch):
    out = os.path.join(scratch, "holdout")
    evaluation.holdout_split(spark, sf_dir, out_dir=out)
    for split in ("base", "test"):
        parts = sorted(glob.glob(os.path.join(out, f"split={split}", "part-*.parquet")))
        assert parts
        keys = []
        for part in parts:
            keys.extend((r.user_id, r.movie_id) for r in
                        spark.read.parquet(part).select("user_id", "movie_id").collect())
        assert keys == sorted(keys)


def test_neighbour_list_file(spark, sf_dir, scratch):
    from quarry.plans import heroes
    out = os.path.join(scratch, "neighbours")
    rows = heroes.hero_neighbors(spark, sf_dir, vertex=20, out_dir=out).collect()
    assert rows
    assert sorted(int(x) for x in _lines(out + "/list")) == sorted(r.neighbor for r in rows)


def test_quarantine_and_valid_rows_cover_every_line_once(spark, sf_dir, scratch):
    from quarry.plans import logs
    from quarry.sources.tables import read_table
    out = os.path.join(scratch, "quarantine")
    valid = logs.access_log_quarantine(spark, sf_dir, out_dir=out)
    bad = spark.read.parquet(out + "/quarantine")
    assert bad.columns == ["line_id", "file_name", "value"]
    ids = [r.line_id for r in valid.select("line_id").collect()] + \
        [r.line_id for r in bad.select("line_id").collect()]
    all_ids = [r.line_id for r in read_table(spark, sf_dir, "log_lines").select("line_id").collect()]
    assert sorted(ids) == sorted(all_ids) and bad.count() > 0
