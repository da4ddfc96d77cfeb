"""History queries against their DuckDB statements, on two table sets."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same, data_dir, duck, duck_rows, spark_rows
from isobar.plans import history as P

CASES = [
    ("history_daily", P.history_daily, P.HISTORY_DAILY_SQL, ["station_id", "datetime"]),
    ("history_rollup", P.history_rollup, P.HISTORY_ROLLUP_SQL, ["station_id", "label"]),
    ("history_stats", P.history_stats, P.HISTORY_STATS_SQL, ["station_id"]),
    ("time_bounds", P.time_bounds, P.TIME_BOUNDS_SQL, ["station_id"]),
    ("heatwave_spans", P.heatwave_spans, P.HEATWAVE_SPANS_SQL, ["station_id", "start_date"]),
    ("heatwave_count", P.heatwave_count, P.HEATWAVE_COUNT_SQL, ["station_id"]),
    ("pairwise_regression", P.pairwise_regression, P.PAIRWISE_REGRESSION_SQL, ["station_id", "x", "y"]),
    ("trailing_stats", P.trailing_stats, P.TRAILING_STATS_SQL, ["station_id"]),
    ("describe_columns", P.describe_columns, P.DESCRIBE_COLUMNS_SQL, ["station_id", "column"]),
    ("distribution_profile", P.distribution_profile, P.DISTRIBUTION_PROFILE_SQL, ["station_id"]),
    ("month_climatology", P.month_climatology, P.MONTH_CLIMATOLOGY_SQL, ["station_id", "month"]),
    ("latest_observation", P.latest_observation, P.LATEST_OBSERVATION_SQL, ["station_id"]),
    ("latest_metrics", P.latest_metrics, P.LATEST_METRICS_SQL, ["station_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,fn,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, fn, sql, key):
    d = data_dir(folder)
    if not os.path.isdir(d):
        pytest.skip(f"{folder} tables absent")
    assert_same(spark_rows(fn(spark, d)), duck_rows(duck(d), sql), key)
