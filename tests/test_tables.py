"""People, purchases and weather jobs against their SQL run by DuckDB."""

import pytest

from quarry.operators.tabular import frost_spells
from quarry.plans import people, purchases, weather
from tests.oracle import check_against_sql

CASES = [
    (weather.station_frost_spells, weather.STATION_FROST_SPELLS_SQL),
    (purchases.items_bought_together, purchases.ITEMS_BOUGHT_TOGETHER_SQL),
    (weather.station_monthly_climate, weather.STATION_MONTHLY_CLIMATE_SQL),
    (people.friends_by_age_ceiling, people.FRIENDS_BY_AGE_CEILING_SQL),
    (people.friends_by_age_rounded, people.FRIENDS_BY_AGE_ROUNDED_SQL),
    (people.teenagers_sql, people.TEENAGERS_SQL),
    (people.profiles_per_age, people.PROFILES_PER_AGE_SQL),
    (people.young_profiles, people.YOUNG_PROFILES_SQL),
    (people.profiles_age_plus_ten, people.PROFILES_AGE_PLUS_TEN_SQL),
    (people.profiles_sorted, people.PROFILES_SORTED_SQL),
    (purchases.customer_total_spend, purchases.CUSTOMER_TOTAL_SPEND_SQL),
    (purchases.customer_spend_ascending, purchases.CUSTOMER_SPEND_ASCENDING_SQL),
    (purchases.customer_spend_descending, purchases.CUSTOMER_SPEND_DESCENDING_SQL),
    (purchases.customer_spend_report, purchases.CUSTOMER_SPEND_REPORT_SQL),
    (weather.station_min_temperature, weather.STATION_MIN_TEMPERATURE_SQL),
    (weather.station_min_temperature_contains, weather.STATION_MIN_TEMPERATURE_CONTAINS_SQL),
    (weather.station_max_temperature, weather.STATION_MAX_TEMPERATURE_SQL),
    (weather.station_min_reading_raw, weather.STATION_MIN_READING_RAW_SQL),
    (weather.station_temperature_span, weather.STATION_TEMPERATURE_SPAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    check_against_sql(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_sql(spark, odd_dir, duck_odd, job, sql):
    check_against_sql(job(spark, odd_dir), duck_odd, sql)


def test_frost_spells_end_with_gaps_and_thaws_only(spark):
    # Readings made up for the test: over New Year, a day that doesn't exist, a thaw and a gap.
    rows = [(20241231, -5), (20250101, -50), (20250101, -1), (20250102, 0), (20250103, -1), (20250230, -9),
            (20250105, -2), (None, -3)]
    readings = spark.createDataFrame([("s", d, "TMIN", v) for d, v in rows],
                                     "station_id string, obs_date int, measure string, value int")
    got = sorted((str(r.start_date), str(r.end_date), r.days, r.lowest) for r in frost_spells(readings).collect())
    assert got == [("2024-12-31", "2025-01-01", 2, -50), ("2025-01-03", "2025-01-03", 1, -1),
                   ("2025-01-05", "2025-01-05", 1, -2)]
