"""Made-up rows with every kind of odd text, and the sample documents."""

import os

from pyspark.sql import SparkSession

ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "two words", "x " * 5000, " lead and trail ", "tab\tand\r\nline\x0bfeed\x0c",
    "double  spaces   and\n \nlines", "naïve café ß Ünïcode 漢字かな交じり文 🙂🙂     x​y",
    "same line\nsame line\nsame line\nother\n same line", "A B C D E F G H " * 9, "!!! WOW!! ### $$$ %|&<>*",
    "one two three four five six seven eight nine one two three four five six seven eight nine",
    "<|endoftext|> inside <|endoftext|>text<|endoftext|>", "I'll we've it's 'tis 12 345 x1y2",
]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def odd_documents(spark: SparkSession):
    """Odd texts, some twice, with NULLs in every other column."""
    texts = [*ODD_TEXTS, *ODD_TEXTS[5:9]]
    return spark.createDataFrame(
        [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", None)
         for i, t in enumerate(texts)], SCHEMA)


def documents(spark: SparkSession, sf_dir: str):
    return spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
