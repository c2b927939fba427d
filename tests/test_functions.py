"""Column helpers, the dict lookup and the lossy name reader on made-up values."""

import os

from pyspark.sql import functions as F

from quarry.functions import other_member, split_field, strip_non_ascii, strip_replacement_char
from quarry.functions import tenths_c_to_f, token_count
from quarry.functions.lookup import dict_lookup
from quarry.sources.delimited import read_lossy_names


def test_scalar_helpers(spark):
    # Values made up for the test.
    df = spark.createDataFrame([("5 1 2 3 ", 1, 2, -161), ("7", 2, 9, None)],
                               "line string, a long, b long, t int")
    rows = df.select(split_field("line", " ", 0).alias("first"),
                     split_field("line", " ", 9).alias("missing"),
                     token_count("line").alias("tokens"),
                     other_member("a", "b", 1).alias("other"),
                     tenths_c_to_f("t").alias("f")).collect()
    assert [(r.first, r.missing, r.tokens, r.other, r.f) for r in rows] == [
        ("5", None, 3, 2, 3.02), ("7", None, 0, 2, None)]


def test_text_stripping(spark):
    df = spark.createDataFrame([("Café (1990) ",), ("Bad�Byte",), (None,)], "t string")
    rows = df.select(strip_non_ascii("t").alias("a"), strip_replacement_char("t").alias("u")).collect()
    assert [(r.a, r.u) for r in rows] == [("Caf (1990) ", "Café (1990) "),
                                        ("BadByte", "BadByte"), (None, None)]


def test_dict_lookup(spark):
    # A made-up id -> name mapping held by the calling program.
    name_of = dict_lookup(spark, {1: "one", 3: "three"})
    df = spark.range(0, 5).withColumn("name", name_of(F.col("id")))
    assert {r.id: r.name for r in df.collect()} == {0: None, 1: "one", 2: None, 3: "three", 4: None}


def test_lossy_names(spark, scratch):
    path = os.path.join(scratch, "lossy-names")
    os.makedirs(path)
    with open(os.path.join(path, "names.txt"), "w", encoding="utf-8") as fh:
        fh.write("1|Caf� (1990)|x\n2|Café (1991)|y\n")
    utf8 = {r.movie_id: r.title for r in read_lossy_names(spark, path).collect()}
    ascii_ = {r.movie_id: r.title for r in read_lossy_names(spark, path, charset="ASCII").collect()}
    assert utf8 == {1: "Caf (1990)", 2: "Café (1991)"}
    assert ascii_ == {1: "Caf (1990)", 2: "Caf (1991)"}
