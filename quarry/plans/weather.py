"""Jobs over weather observations (``weather_readings``).

Values are tenths of a degree Celsius for temperatures.  Measures come in
dirty variants ('tmin', 'TMIN ', 'TMIN_EST'); exact matching keeps only the
clean code, substring matching keeps every variant that contains it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import tenths_c_to_f
from quarry.operators.ordering import with_position
from quarry.operators.tabular import (extreme_reading, extreme_temperature_f, frost_spells,
                                      monthly_climate)
from quarry.sources.tables import read_table

TABLE = "weather_readings"


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE).select("station_id", "measure", "value")


def station_min_temperature(spark: SparkSession, folder: str,
                            measure: str = "TMIN") -> DataFrame:
    """Coldest exact-``measure`` reading per station in °F, coldest first."""
    coldest = extreme_temperature_f(_readings(spark, folder), "station_id", "value",
                                    "measure", measure, match="exact", how="min")
    return with_position(coldest, [F.asc("temp_f"), F.asc("station_id")])


STATION_MIN_TEMPERATURE_SQL = """
WITH m AS (
  SELECT station_id, round(min(value) * 0.1 * 1.8 + 32, 2) AS temp_f
  FROM weather_readings WHERE measure = 'TMIN' AND value IS NOT NULL
  GROUP BY station_id)
SELECT station_id, temp_f,
       CAST(row_number() OVER (ORDER BY temp_f, station_id) AS INTEGER) AS position
FROM m
"""


def station_min_temperature_contains(spark: SparkSession, folder: str,
                                     measure: str = "TMIN") -> DataFrame:
    """Coldest reading per station among measures containing ``measure``, with a text line."""
    coldest = extreme_temperature_f(_readings(spark, folder), "station_id", "value",
                                    "measure", measure, match="contains", how="min")
    return coldest.withColumn(
        "line", F.format_string("%s:\t%.2fF", F.col("station_id"), F.col("temp_f")))


STATION_MIN_TEMPERATURE_CONTAINS_SQL = """
WITH m AS (
  SELECT station_id, round(min(value) * 0.1 * 1.8 + 32, 2) AS temp_f
  FROM weather_readings WHERE contains(measure, 'TMIN') AND value IS NOT NULL
  GROUP BY station_id)
SELECT station_id, temp_f, station_id || ':' || chr(9) || printf('%.2f', temp_f) || 'F' AS line
FROM m
"""


def station_max_temperature(spark: SparkSession, folder: str,
                            measure: str = "TMAX") -> DataFrame:
    """Warmest reading per station among measures containing ``measure``, in °F."""
    return extreme_temperature_f(_readings(spark, folder), "station_id", "value",
                                 "measure", measure, match="contains", how="max")


STATION_MAX_TEMPERATURE_SQL = """
SELECT station_id, round(max(value) * 0.1 * 1.8 + 32, 2) AS temp_f
FROM weather_readings WHERE contains(measure, 'TMAX') AND value IS NOT NULL
GROUP BY station_id
"""


def station_min_reading_raw(spark: SparkSession, folder: str,
                            measure: str = "TMIN") -> DataFrame:
    """Smallest raw value per station for the exact ``measure``."""
    return extreme_reading(_readings(spark, folder), "station_id", "value", "measure",
                           measure, match="exact", how="min", name="min_value")


STATION_MIN_READING_RAW_SQL = """
SELECT station_id, min(value) AS min_value
FROM weather_readings WHERE measure = 'TMIN' AND value IS NOT NULL
GROUP BY station_id
"""


def station_temperature_span(spark: SparkSession, folder: str) -> DataFrame:
    """Coldest TMIN, warmest TMAX and their spread per station, in °F.

    Both extremes come from one aggregation pass (one shuffle), not from
    two aggregates joined together.
    """
    readings = _readings(spark, folder).filter(F.col("value").isNotNull())
    ext = readings.groupBy("station_id").agg(
        F.min(F.when(F.col("measure") == "TMIN", F.col("value"))).alias("__lo"),
        F.max(F.when(F.col("measure") == "TMAX", F.col("value"))).alias("__hi"))
    both = ext.filter(F.col("__lo").isNotNull() & F.col("__hi").isNotNull())
    out = both.select("station_id", tenths_c_to_f("__lo").alias("min_f"),
                      tenths_c_to_f("__hi").alias("max_f"))
    return out.withColumn("span_f", F.round(F.col("max_f") - F.col("min_f"), 2))


STATION_TEMPERATURE_SPAN_SQL = """
WITH lo AS (
  SELECT station_id, round(min(value) * 0.1 * 1.8 + 32, 2) AS min_f
  FROM weather_readings WHERE measure = 'TMIN' AND value IS NOT NULL GROUP BY station_id),
hi AS (
  SELECT station_id, round(max(value) * 0.1 * 1.8 + 32, 2) AS max_f
  FROM weather_readings WHERE measure = 'TMAX' AND value IS NOT NULL GROUP BY station_id)
SELECT lo.station_id, min_f, max_f, round(CAST(max_f AS DECIMAL(18,2)) - CAST(min_f AS DECIMAL(18,2)), 2)::DOUBLE AS span_f
FROM lo JOIN hi USING (station_id)
"""


def station_monthly_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily low and high, rainfall and days with frost per station and month."""
    return monthly_climate(read_table(spark, folder, TABLE)
                           .select("station_id", "obs_date", "measure", "value"))


STATION_MONTHLY_CLIMATE_SQL = """
WITH d AS (
  SELECT station_id, obs_date, min(value) FILTER (measure = 'TMIN') AS low,
         max(value) FILTER (measure = 'TMAX') AS high, max(value) FILTER (measure = 'PRCP') AS rain
  FROM weather_readings WHERE value IS NOT NULL AND measure IN ('TMIN', 'TMAX', 'PRCP')
  GROUP BY station_id, obs_date)
SELECT station_id, CAST(obs_date // 100 AS INTEGER) AS month,
       avg(low) * 0.1 * 1.8 + 32 AS mean_low_f, avg(high) * 0.1 * 1.8 + 32 AS mean_high_f,
       CAST(sum(rain) AS DOUBLE) * 0.1 AS rain_mm, count(*) FILTER (low < 0) AS frost_days
FROM d GROUP BY station_id, obs_date // 100
"""


def station_frost_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of consecutive frost days of each station, with its lowest temperature in °F."""
    spells = frost_spells(read_table(spark, folder, TABLE))
    return spells.select("station_id", "start_date", "end_date", "days",
                         tenths_c_to_f("lowest").alias("lowest_f"))


STATION_FROST_SPELLS_SQL = """
WITH d AS (SELECT station_id, CAST(try_strptime(CAST(obs_date AS VARCHAR), '%Y%m%d') AS DATE) AS day,
                  min(value) AS low
           FROM weather_readings WHERE measure = 'TMIN' AND value IS NOT NULL GROUP BY 1, 2),
f AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS spell
      FROM d WHERE low < 0 AND day IS NOT NULL)
SELECT station_id, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       round(min(low) * 0.1 * 1.8 + 32, 2) AS lowest_f
FROM f GROUP BY station_id, spell
"""
