"""Feature, hourly and display queries against their DuckDB statements."""

from __future__ import annotations

import os
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck, duck_rows, spark_rows
from isobar.operators import features as FE
from isobar.plans import display as D
from isobar.plans import features as FT
from isobar.plans import hourly as HR

CASES = [
    ("calendar_features", FT.calendar_features, FT.CALENDAR_FEATURES_SQL, ["station_id", "datetime"]),
    ("daylight_hours", FT.daylight_hours, FT.DAYLIGHT_HOURS_SQL, ["station_id", "datetime"]),
    ("temp_window_features", FT.temp_window_features, FT.TEMP_WINDOW_FEATURES_SQL, ["station_id", "datetime"]),
    ("covariate_window_features", FT.covariate_window_features, FT.COVARIATE_WINDOW_FEATURES_SQL,
     ["station_id", "datetime", "covariate"]),
    ("lead_targets", FT.lead_targets, FT.LEAD_TARGETS_SQL, ["station_id", "datetime"]),
    ("interpolate_gaps", FT.interpolate_gaps, FT.INTERPOLATE_GAPS_SQL, ["station_id", "datetime"]),
    ("fill_gaps_from_past", FT.fill_gaps_from_past, FT.FILL_GAPS_FROM_PAST_SQL, ["station_id", "datetime"]),
    ("condition_indicators", FT.condition_indicators, FT.CONDITION_INDICATORS_SQL, ["column", "category"]),
    ("column_pruning", FT.column_pruning, FT.COLUMN_PRUNING_SQL, ["station_id", "column"]),
    ("upsert_hourly", HR.upsert_hourly, HR.UPSERT_HOURLY_SQL, ["station_id", "datetime"]),
    ("hourly_to_daily", HR.hourly_to_daily, HR.HOURLY_TO_DAILY_SQL, ["station_id", "date"]),
    ("apparent_temperature", HR.apparent_temperature, HR.APPARENT_TEMPERATURE_SQL, ["station_id", "date"]),
    ("hourly_horizon_targets", HR.hourly_horizon_targets, HR.HOURLY_HORIZON_TARGETS_SQL,
     ["station_id", "date", "horizon"]),
    ("hourly_feature_matrix", HR.hourly_feature_matrix, HR.HOURLY_FEATURE_MATRIX_SQL,
     ["station_id", "date", "horizon"]),
    ("hourly_daily_reconcile", HR.hourly_daily_reconcile, HR.HOURLY_DAILY_RECONCILE_SQL, ["station_id", "date"]),
    ("provider_forecast_accuracy", HR.provider_forecast_accuracy, HR.PROVIDER_FORECAST_ACCURACY_SQL, ["station_id", "lead_hours"]),
    ("compass_direction", HR.compass_direction, HR.COMPASS_DIRECTION_SQL, ["station_id", "datetime"]),
    ("sky_state", HR.sky_state, HR.SKY_STATE_SQL, ["station_id", "datetime"]),
    ("observation_age", HR.observation_age, HR.OBSERVATION_AGE_SQL, ["station_id"]),
    ("comfort_score", D.comfort_score, D.COMFORT_SCORE_SQL, ["station_id", "datetime"]),
    ("threshold_bands", D.threshold_bands, D.THRESHOLD_BANDS_SQL, ["station_id", "datetime"]),
    ("moon_phase", D.moon_phase, D.MOON_PHASE_SQL, ["station_id", "datetime"]),
    ("advisories", D.advisories, D.ADVISORIES_SQL, ["station_id", "datetime"]),
    ("classify_conditions", D.classify_conditions, D.CLASSIFY_CONDITIONS_SQL, ["conditions"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, key):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} tables absent")
    assert_same(spark_rows(fn(spark, d)), duck_rows(duck(d), sql), key)


def test_gaps_take_the_last_earlier_value(spark):
    values = [None, 10.0, None, None, 16.0, None]
    table = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "station_id LONG, datetime INT, x DOUBLE")
    assert [r.x for r in FE.fill_from_past(table, ["x"]).orderBy("datetime").collect()] == [None, 10.0, 10.0, 10.0, 16.0, 16.0]


def test_local_times_ignore_the_session_time_zone(spark):
    table = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-31 01:30:00' AS a, TIMESTAMP_NTZ'2024-03-31 03:30:00.5' AS b")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # its clocks skip an hour between the two
    try:
        assert table.select(FE.local_seconds(F.col("b")) - FE.local_seconds(F.col("a"))).first()[0] == 7200.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_windows_of_many_columns_match_those_of_one(spark):
    # Made-up series with gaps and values that are not finite, read in batches shorter than a window.
    odd = {5: None, 6: None, 7: None, 20: float("nan"), 40: float("inf")}
    rows = [(s, i, odd.get(i, (i * 37 % 11) / 7 + s), None if i % 4 else float(i)) for s in (1, 2, 3) for i in range(s * 20)]
    table = spark.createDataFrame(rows, "station_id LONG, datetime INT, a DOUBLE, b DOUBLE")
    one = table.select("station_id", "datetime", *[x for c in "ab" for x in FE.lag_diff_roll(F.col(c), f"{c}_", [1, 3], [3, 7])])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        many = FE.lag_diff_roll_many(table.withColumn("position", FE.trend()), ["a", "b"], [1, 3], [3, 7])
        assert_same(spark_rows(many.select(*one.columns)), spark_rows(one), ["station_id", "datetime"], tol=0)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
