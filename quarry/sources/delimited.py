"""Delimited-text sources with declared schemas.

Every reader runs in PERMISSIVE mode: a malformed field becomes NULL instead
of failing the job, and nothing is inferred unless asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import strip_non_ascii, strip_replacement_char


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",", encoding: str = "UTF-8", quote: str = '"',
                   header: bool = False) -> DataFrame:
    """Headerless (by default) delimited text with a declared schema."""
    return (spark.read.schema(schema)
            .option("mode", "PERMISSIVE")
            .option("header", header)
            .option("sep", sep)
            .option("quote", quote)
            .option("encoding", encoding)
            .csv(path))


# Types that values may stand for, the narrowest first.
VALUE_TYPES = ("int", "bigint", "double", "boolean", "date")


def typed_by_values(rows: DataFrame) -> DataFrame:
    """Text columns with the first of ``VALUE_TYPES`` that gives every value back as written.

    So '007', '1.50' or a number too long for its type keep a column as text.  A column
    without values stays text as well.
    """
    def fits(column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        return F.every(value.try_cast(kind).cast("string").eqNullSafe(value))

    tests = [(c, t) for c in rows.columns for t in VALUE_TYPES]
    if not tests:
        return rows
    found = rows.agg(*[fits(c, t) for c, t in tests], *[F.count(f"`{c}`") for c in rows.columns]).first()
    filled = dict(zip(rows.columns, found[len(tests):]))
    kinds = {c: t for (c, t), fit in reversed(list(zip(tests, found))) if fit and filled[c]}
    return rows.select(*[F.col(f"`{c}`").cast(kinds.get(c, "string")).alias(c) for c in rows.columns])


def read_csv_with_header(spark: SparkSession, *paths: str, infer_types: bool = True,
                         multiline: bool = False) -> DataFrame:
    """CSV whose first line names the columns; one type per column, found from all values.

    Each path holds files of one column order; columns are matched by name.  Quotes inside
    quoted values are doubled.  Set ``multiline`` if values may hold line breaks; one task
    then reads each file, so keep such files under about a gigabyte.
    """
    exports = [spark.read.csv(p, header=True, multiLine=multiline, escape='"') for p in paths]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)
    return typed_by_values(merged) if infer_types else merged


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated lines with a declared schema."""
    return read_delimited(spark, path, schema, sep="\t")


def read_quoted_names(spark: SparkSession, path: str, id_col: str = "hero_id",
                      name_col: str = "name") -> DataFrame:
    """Space-separated ``id "name"`` lines; the quoted name may hold spaces and commas."""
    schema = T.StructType([T.StructField(id_col, T.LongType()),
                           T.StructField(name_col, T.StringType())])
    return read_delimited(spark, path, schema, sep=" ", quote='"')


def read_catalog(spark: SparkSession, path: str, sep: str = "|",
                 encoding: str = "UTF-8", id_col: str = "movie_id",
                 title_col: str = "title") -> DataFrame:
    """Id and title, the first two fields of a catalogue file.

    Later fields are ignored: a schema shorter than the line is accepted in
    PERMISSIVE mode and the rest of the line is dropped.
    """
    schema = T.StructType([T.StructField(id_col, T.LongType()),
                           T.StructField(title_col, T.StringType())])
    return read_delimited(spark, path, schema, sep=sep, encoding=encoding)


def read_double_colon(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """'::'-separated lines, as used by large rating dumps."""
    return read_delimited(spark, path, schema, sep="::")


def read_lossy_names(spark: SparkSession, path: str, sep: str = "|",
                     charset: str = "UTF-8", id_col: str = "movie_id",
                     title_col: str = "title") -> DataFrame:
    """Id and name with undecodable bytes dropped.

    UTF-8 input loses the U+FFFD marks its decoder left; ``charset="ASCII"``
    keeps only 7-bit characters.
    """
    names = read_catalog(spark, path, sep=sep,
                         encoding="UTF-8" if charset.upper() == "ASCII" else charset,
                         id_col=id_col, title_col=title_col)
    clean = strip_non_ascii(title_col) if charset.upper() == "ASCII" \
        else strip_replacement_char(title_col)
    return names.withColumn(title_col, clean)


def read_full_catalog(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """Id, title, release date and genres (a JSON array) of UTF-8 catalogue files.

    Bytes of a title that are not UTF-8 are dropped.  Fields may be quoted, with
    inner quotes doubled, and may hold line breaks, so one task reads a file; keep files
    under about a gigabyte.
    """
    rows = (spark.read.schema("movie_id bigint, title string, release_date string, genres string")
            .csv(path, sep=sep, encoding="UTF-8", escape='"', multiLine=True))
    return (rows.withColumn("title", F.nullif(strip_replacement_char("title"), F.lit("")))
            .withColumn("genres", F.from_json("genres", "array<string>")))
