"""Keyed counts, sums, means and extremes over plain tables.

Every aggregation here is decomposable (count, sum, min, max), so Spark
aggregates each input partition before the shuffle and a hot key costs one
partial row per partition, not a share of the raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import ceil_div, round_mean_half_up, tenths_c_to_f


def count_by_key(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per value of ``key``; NULL keys form one group of their own."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def mean_per_key(df: DataFrame, key: str, value: str, how: str = "ceil",
                 scale: int = 2, name: str = "avg") -> DataFrame:
    """Mean of ``value`` per non-NULL ``key``, rounded up or half-up.

    ``how="ceil"`` gives the ceiling of the mean as BIGINT; ``how="round"``
    gives the mean rounded half away from zero to ``scale`` decimals.  NULL
    values are skipped; a key whose values are all NULL gets no row.
    """
    sums = (df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.sum(value).alias("__total"), F.count(value).alias("__count")))
    if how == "ceil":
        mean = ceil_div("__total", "__count")
    elif how == "round":
        mean = round_mean_half_up("__total", "__count", scale)
    else:
        raise ValueError(f"unknown rounding {how!r}")
    return sums.select(key, mean.alias(name))


def exact_total(df: DataFrame, key: str, amount: str, name: str = "total",
                precision: int = 18, scale: int = 2) -> DataFrame:
    """Exact sum of ``amount`` per ``key`` in DECIMAL(precision, scale).

    Each amount is first taken as the nearest ``scale``-decimal value, so
    the total is exact and does not depend on row order or partitioning, as
    floating-point sums would.  All-NULL groups get a NULL total.
    """
    dec = f"decimal({precision},{scale})"
    return (df.groupBy(key)
            .agg(F.sum(F.col(amount).cast(dec)).cast(dec).alias(name)))


def extreme_reading(df: DataFrame, key: str, value: str, measure_col: str,
                    measure: str, match: str = "exact", how: str = "min",
                    name: str = "value") -> DataFrame:
    """Smallest or largest ``value`` per ``key`` among the chosen readings.

    ``match="exact"`` keeps rows whose ``measure_col`` equals ``measure``
    (case and spaces matter); ``match="contains"`` keeps rows where it holds
    ``measure`` as a substring.  NULL values are skipped, and a key with no
    selected reading gets no row.
    """
    m = F.col(measure_col)
    chosen = (m == measure) if match == "exact" else m.contains(measure)
    agg = F.min(value) if how == "min" else F.max(value)
    return (df.filter(chosen & F.col(value).isNotNull())
            .groupBy(key).agg(agg.alias(name)))


def extreme_temperature_f(df: DataFrame, key: str, value: str, measure_col: str,
                          measure: str, match: str = "exact", how: str = "min",
                          name: str = "temp_f") -> DataFrame:
    """``extreme_reading`` converted from tenths of °C to °F after aggregating.

    The conversion is increasing, so converting once per key picks the same
    reading as converting every row, at a fraction of the work.
    """
    raw = extreme_reading(df, key, value, measure_col, measure, match, how, "__raw")
    return raw.select(key, tenths_c_to_f("__raw").alias(name))


def monthly_climate(readings: DataFrame) -> DataFrame:
    """Means of the daily low and high, rainfall and frost days per station and month.

    Repeated readings of a day count once: the lowest TMIN, the highest TMAX and
    the highest PRCP.  A measure without readings gives NULL, and no frost days.
    """
    value, measure = F.col("value"), F.col("measure")
    days = (readings.filter(value.isNotNull() & measure.isin("TMIN", "TMAX", "PRCP"))
            .groupBy("station_id", "obs_date")
            .agg(F.min(F.when(measure == "TMIN", value)).alias("low"),
                 F.max(F.when(measure == "TMAX", value)).alias("high"),
                 F.max(F.when(measure == "PRCP", value)).alias("rain")))
    month = F.floor(F.col("obs_date") / 100).cast("int").alias("month")
    return days.groupBy("station_id", month).agg(
        (F.avg("low") * 0.1 * 1.8 + 32).alias("mean_low_f"),
        (F.avg("high") * 0.1 * 1.8 + 32).alias("mean_high_f"),
        (F.sum("rain") * 0.1).alias("rain_mm"),
        F.count_if(F.col("low") < 0).alias("frost_days"))


def frost_spells(readings: DataFrame) -> DataFrame:
    """Runs of days with a low below freezing: (station_id, start_date, end_date, days, lowest).

    A day's low is its smallest exact TMIN value; a day without one ends a spell.  Values
    stay in tenths of a degree Celsius.  Dates that don't exist are left out.
    """
    text = F.col("obs_date").cast("string")
    day = F.when(text.rlike(r"^\d{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))
    frost = (readings.filter((F.col("measure") == "TMIN") & F.col("value").isNotNull())
             .groupBy("station_id", day.alias("day")).agg(F.min("value").alias("low"))
             .filter("day IS NOT NULL AND low < 0"))
    # Within a spell, dates and row numbers rise together.
    nth = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    return (frost.withColumn("spell", F.date_sub("day", nth)).groupBy("station_id", "spell")
            .agg(F.min("day").alias("start_date"), F.max("day").alias("end_date"),
                 F.count(F.lit(1)).alias("days"), F.min("low").alias("lowest")).drop("spell"))
