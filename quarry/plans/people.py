"""Jobs over the people table (``friend_profiles``).

Columns: ``person_id`` (unique), ``name``, ``age``, ``num_friends``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_position
from quarry.operators.tabular import count_by_key, mean_per_key
from quarry.sources.delimited import read_csv_with_header
from quarry.sources.tables import read_table

TABLE = "friend_profiles"


def friends_by_age_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    """Mean friends per age, rounded up, largest mean first.

    The table is read with its declared four-column schema.  Rows missing
    age or friend count are ignored.
    """
    people = read_table(spark, folder, TABLE)
    means = mean_per_key(people, "age", "num_friends", how="ceil", name="avg_friends")
    ranked = with_position(means, [F.desc("avg_friends"), F.asc("age")])
    return ranked.select("age", "avg_friends", "position").orderBy("position")


FRIENDS_BY_AGE_CEILING_SQL = """
WITH m AS (
  SELECT age, CAST(ceil(sum(num_friends) / count(num_friends)) AS BIGINT) AS avg_friends
  FROM friend_profiles
  WHERE age IS NOT NULL AND num_friends IS NOT NULL
  GROUP BY age)
SELECT age, avg_friends,
       CAST(row_number() OVER (ORDER BY avg_friends DESC, age ASC) AS INTEGER) AS position
FROM m
"""


def friends_by_age_rounded(spark: SparkSession, folder: str,
                           people_csv: str | None = None) -> DataFrame:
    """Mean friends per age, rounded half up to two decimals, in age order.

    Column names are taken from the file itself: from the header row of
    ``people_csv`` when given, whatever the order of its columns, or from the
    table in ``folder``.
    """
    people = (read_csv_with_header(spark, people_csv) if people_csv
              else read_table(spark, folder, TABLE, declared=False))
    means = mean_per_key(people, "age", "num_friends", how="round", scale=2,
                         name="avg_friends")
    ranked = with_position(means, [F.asc("age")])
    return ranked.select("age", "avg_friends", "position").orderBy("position")


FRIENDS_BY_AGE_ROUNDED_SQL = """
WITH s AS (
  SELECT age, sum(num_friends) AS t, count(num_friends) AS c
  FROM friend_profiles
  WHERE age IS NOT NULL AND num_friends IS NOT NULL
  GROUP BY age)
SELECT age,
       CAST(sign(t) * ((abs(t) * 200 + c) // (2 * c)) AS DOUBLE) / 100 AS avg_friends,
       CAST(row_number() OVER (ORDER BY age) AS INTEGER) AS position
FROM s
"""


def teenagers_sql(spark: SparkSession, folder: str, low: int = 13,
                  high: int = 19) -> DataFrame:
    """Persons aged ``low`` to ``high`` inclusive, selected with SQL over a view."""
    read_table(spark, folder, TABLE).createOrReplaceTempView("friend_profiles")
    return spark.sql(
        "SELECT person_id, name, age, num_friends FROM friend_profiles "
        "WHERE age BETWEEN :low AND :high",
        args={"low": low, "high": high})


TEENAGERS_SQL = """
SELECT person_id, name, age, num_friends FROM friend_profiles
WHERE age BETWEEN 13 AND 19
"""


def profiles_per_age(spark: SparkSession, folder: str) -> DataFrame:
    """Persons per age in age order; unknown ages form one NULL row first."""
    people = read_table(spark, folder, TABLE)
    return count_by_key(people, "age").orderBy(F.asc_nulls_first("age"))


PROFILES_PER_AGE_SQL = """
SELECT age, count(*) AS n FROM friend_profiles GROUP BY age
"""


def young_profiles(spark: SparkSession, folder: str, bound: int = 21) -> DataFrame:
    """Persons strictly younger than ``bound``."""
    people = read_table(spark, folder, TABLE)
    return people.filter(F.col("age") < bound).select("person_id", "name", "age")


YOUNG_PROFILES_SQL = """
SELECT person_id, name, age FROM friend_profiles WHERE age < 21
"""


def profiles_age_plus_ten(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's name with the age increased by ten (NULL stays NULL)."""
    people = read_table(spark, folder, TABLE)
    return people.select("person_id", "name",
                         F.try_add(F.col("age"), F.lit(10)).alias("age_plus_ten"))


PROFILES_AGE_PLUS_TEN_SQL = """
SELECT person_id, name, age + 10 AS age_plus_ten FROM friend_profiles
"""


def profiles_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """All persons by age (unknown first) and id, with their position."""
    people = read_table(spark, folder, TABLE)
    ranked = with_position(people, [F.asc_nulls_first("age"), F.asc("person_id")])
    return ranked.select("person_id", "name", "age", "num_friends", "position")


PROFILES_SORTED_SQL = """
SELECT person_id, name, age, num_friends,
       CAST(row_number() OVER (ORDER BY age ASC NULLS FIRST, person_id) AS INTEGER) AS position
FROM friend_profiles
"""


def profiles_head(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A preview of ``n`` rows in no defined order."""
    return read_table(spark, folder, TABLE).limit(n)
