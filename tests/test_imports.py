"""Exported files with odd values, loaded into typed tables."""

import datetime

from quarry.plans.imports import import_catalogue, merge_people
from quarry.session import fresh_folder
from quarry.sources.delimited import typed_by_values


def test_catalogue_drops_bytes_that_are_not_text(spark, tmp_path):
    # Catalogue lines made up for the test; \xff is no UTF-8.
    (tmp_path / "part").write_bytes(
        b'1|" Caf\xc3\xa9\xff | ""x"" "|17-Dec-1979|"[""noir"",""odd"",null,""noir""]"\n'
        b'2|\xff|31-Feb-1980|\n3|a\\b|1980|"[]"\n')
    rows = {r.movie_id: tuple(r)[1:] for r in import_catalogue(spark, str(tmp_path)).collect()}
    assert rows == {1: (' Café | "x" ', datetime.date(1979, 12, 17), ["Film-Noir", "odd"]),
                    2: (None, None, []), 3: ("a\\b", None, [])}


def test_caller_chooses_the_labels(spark, tmp_path):
    (tmp_path / "part").write_text('1|a||"[""war"",""noir""]"\n')
    got = import_catalogue(spark, str(tmp_path), {"war": "Krieg"}).first()
    assert got.genres == ["Krieg", "noir"]


def test_people_are_matched_by_column_name(spark):
    folder = fresh_folder(spark, "people-test")
    # People made up for the test.
    texts = ['person_id,name,age,num_friends\n1," Ann, ""A""\nB ",30,5',
             'num_friends,age,name,person_id\n7,,"",2']
    for n, text in enumerate(texts):
        spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(f"{folder}/{n}")
    got = merge_people(spark, [f"{folder}/0", f"{folder}/1"])
    assert sorted(map(tuple, got.collect())) == [(1, ' Ann, "A"\nB ', 30, 5), (2, None, None, 7)]
    assert [t for _, t in got.dtypes] == ["bigint", "string", "int", "int"]


def test_names_that_look_like_numbers_stay_as_written(spark):
    folder = fresh_folder(spark, "people-test")
    # People made up for the test; each export alone could be taken for numbers.
    names = [["007", "08"], ["1e3", "5.10"], ["9", None]]
    for n, pair in enumerate(names):
        rows = [(10 * n + i, name, 30, 5) for i, name in enumerate(pair)]
        spark.createDataFrame(rows, "person_id long, name string, age int, num_friends int").write.csv(
            f"{folder}/{n}", header=True)
    got = merge_people(spark, [f"{folder}/{n}" for n in range(3)]).collect()
    assert {r.person_id: r.name for r in got} == {
        10 * n + i: name for n, pair in enumerate(names) for i, name in enumerate(pair)}


def test_one_type_per_column_that_loses_nothing(spark):
    rows = spark.createDataFrame(
        [("1", "1", "2.5", "01", "true", "2024-02-29", None, "9" * 30),
         ("-2", "3000000000", "1", "2", "false", None, None, "1")],
        "a string, b string, c string, d string, e string, f string, g string, `h.i` string")
    typed = typed_by_values(rows)
    assert [t for _, t in typed.dtypes] == [
        "int", "bigint", "string", "string", "boolean", "date", "string", "string"]
    assert typed.columns == rows.columns
    assert typed_by_values(rows.limit(0)).dtypes == rows.dtypes
