"""Physical plans keep the properties the library relies on at scale."""

from __future__ import annotations

import re

from conftest import data_dir
from isobar.operators.features import lag_diff_roll
from isobar.plans import features, history, hourly


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_rows_collapse_copies_before_the_shuffle(spark):
    daily = _plan(history.history_daily(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in daily and daily.find("Partial") > daily.rfind("Exchange hashpartitioning") > 0
    # Hours have few copies: sorting them where they are read would hold whole input splits in memory.
    hours = _plan(hourly.upsert_hourly(spark, data_dir("sf0.001")))
    assert hours.count("Exchange hashpartitioning") == 1
    assert hours.find("Exchange hashpartitioning") > hours.rfind("Sort [") > hours.rfind("WindowGroupLimit") > 0


def test_date_range_and_columns_reach_the_scan(spark):
    plan = _plan(history.history_rollup(spark, data_dir("sf0.001"), start="2024-01-01", end="2024-12-31"))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(datetime,2024-01-01\)", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(datetime,2024-12-31\)", plan)
    read = re.search(r"ReadSchema: (struct<[^\n]*)", plan).group(1)
    assert "description" not in read and "name:" not in read


def test_window_features_share_one_sort(spark):
    plan = _plan(features.temp_window_features(spark, data_dir("sf0.001")))
    assert plan.count("Window [") == 2  # deduplication, then every feature column
    assert plan.count("Exchange hashpartitioning") == 2


def test_covariate_windows_shuffle_wide_rows_once_by_station(spark):
    plan = _plan(features.covariate_window_features(spark, data_dir("sf0.001")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2  # deduplication by (station, date), then wide rows by station
    assert sum(1 for e in exchanges if e.startswith("station_id") and "datetime" not in e) == 1


def test_history_summary_uses_the_window_partitioning(spark):
    plan = _plan(history.history_stats(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_hourly_log_is_shuffled_once(spark):
    plan = _plan(hourly.hourly_to_daily(spark, data_dir("sf0.001")))
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+L?, (\w+)#", plan) == [("station_id", "date")]
