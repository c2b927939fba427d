"""Jobs that load exported files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_folder
from quarry.sources.delimited import read_csv_with_header, read_full_catalog
from quarry.sources.tables import PEOPLE

# Readable names of the catalogue's genres.
GENRE_LABELS = {
    "action": "Action", "adventure": "Adventure", "animation": "Animation",
    "children": "Children's", "comedy": "Comedy", "crime": "Crime",
    "documentary": "Documentary", "drama": "Drama", "fantasy": "Fantasy", "horror": "Horror",
    "musical": "Musical", "mystery": "Mystery", "noir": "Film-Noir", "romance": "Romance",
    "scifi": "Sci-Fi", "thriller": "Thriller", "war": "War", "western": "Western",
}


def import_catalogue(spark: SparkSession, path: str, labels: Mapping[str, str] = GENRE_LABELS,
                     out_dir: str | None = None) -> DataFrame:
    """Load raw catalogue files into a table (movie_id, title, released, genres).

    ``released`` is NULL unless the file gives a real date such as 17-Dec-1979.
    Genres without a label keep their name.
    """
    raw = read_full_catalog(spark, path)
    label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair]) if labels else None
    genres = F.array_distinct(F.filter(F.coalesce("genres", F.array().cast("array<string>")),
                                       lambda g: g.isNotNull()))
    if label is not None:
        genres = F.transform(genres, lambda g: F.coalesce(label[g], g))
    released = F.when(F.col("release_date").rlike(r"^\d{2}-[A-Z][a-z]{2}-\d{4}$"),
                      F.try_to_timestamp("release_date", F.lit("dd-MMM-yyyy")).cast("date"))
    out = out_dir or fresh_folder(spark, "catalogue")
    raw.select("movie_id", "title", released.alias("released"),
               F.array_sort(genres).alias("genres")).write.parquet(out)
    return spark.read.parquet(out)


def merge_people(spark: SparkSession, paths: Sequence[str], out_dir: str | None = None) -> DataFrame:
    """Merge people exports, CSV with a header row, into one typed table.

    Each path holds files of one column order; columns are matched by name.
    An empty name is NULL.
    """
    merged = read_csv_with_header(spark, *paths, multiline=True)
    typed = merged.select(*[F.col(f.name).cast(f.dataType) for f in PEOPLE])
    out = out_dir or fresh_folder(spark, "people")
    typed.withColumn("name", F.nullif("name", F.lit(""))).write.parquet(out)
    return spark.read.parquet(out)
