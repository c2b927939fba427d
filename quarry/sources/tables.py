"""Declared schemas of the input tables and their loader.

A folder of inputs holds one ``<name>.parquet`` per table.  Declaring the
schema avoids reading footers to infer it and pins the types every job
relies on; only the columns a job selects are read from the files.

The same tables can also be kept in the plain-text layouts that tools
commonly export, one folder ``<name>`` per table; setting the session
option ``quarry.input.format`` to ``text`` makes every job read those:

* ``friend_profiles``, ``purchase_records``, ``weather_readings``: headerless CSV
* ``movie_ratings``: tab-separated lines
* ``movie_titles``: pipe-separated UTF-8 lines, id and title first
* ``hero_names``: ``id "name"`` lines, space-separated with a quoted name
* ``book_lines``, ``hero_links``: plain lines (ids follow line order)
* ``log_lines``: raw log files, any number per folder (ids follow file and line order)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PEOPLE = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("num_friends", T.IntegerType()),
])

PURCHASES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("amount", T.DoubleType()),
])

READINGS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("obs_date", T.IntegerType()),
    T.StructField("measure", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("m_flag", T.StringType()),
    T.StructField("q_flag", T.StringType()),
    T.StructField("s_flag", T.StringType()),
    T.StructField("obs_time", T.StringType()),
])

LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

NAMES = T.StructType([
    T.StructField("hero_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

TITLES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("info_url", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "friend_profiles": PEOPLE,
    "purchase_records": PURCHASES,
    "weather_readings": READINGS,
    "book_lines": LINES,
    "hero_names": NAMES,
    "hero_links": LINES,
    "movie_titles": TITLES,
    "movie_ratings": RATINGS,
    "log_lines": LOG_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


FORMAT_OPTION = "quarry.input.format"


def input_format(spark: SparkSession) -> str:
    return spark.conf.get(FORMAT_OPTION, "parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               declared: bool = True) -> DataFrame:
    """Load table ``name`` from ``folder``.

    With ``declared`` the table's declared schema is used; without it the
    column names and types come from the file itself, the way a header row
    names the columns of a CSV file.
    """
    if input_format(spark) == "text":
        return read_text_table(spark, folder, name)
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from its plain-text layout in ``folder/name``."""
    from quarry.sources import delimited, text

    path = f"{folder.rstrip('/')}/{name}"
    if name in ("friend_profiles", "purchase_records", "weather_readings"):
        return delimited.read_delimited(spark, path, SCHEMAS[name])
    if name == "movie_ratings":
        return delimited.read_tsv(spark, path, RATINGS)
    if name == "movie_titles":
        return delimited.read_catalog(spark, path)
    if name == "hero_names":
        return delimited.read_quoted_names(spark, path)
    if name in ("book_lines", "hero_links"):
        return text.read_numbered_lines(spark, path)
    if name == "log_lines":
        return text.read_numbered_lines(spark, path, with_file=True)
    raise ValueError(f"no text layout for table {name!r}")
