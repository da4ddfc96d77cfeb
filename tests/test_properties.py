"""Properties of the operators on small tables built here (made-up rows, odd ones included)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, spark_rows
from isobar.operators import long_series
from isobar.operators.current import current_daily, upsert
from isobar.operators.features import interpolate, lag_diff_roll
from isobar.operators.history import run_spans

SCHEMA = "station_id BIGINT, datetime DATE, temp DOUBLE, humidity DOUBLE, loaded_at TIMESTAMP"


def _log(seed: int = 7, stations: int = 3, days: int = 40):
    """A made-up append log: copies, revisions with later load times, nulls and gaps."""
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2026, 1, 1)
    for s in range(stations):
        for d in range(days):
            if rng.random() < 0.1:
                continue  # a missing date
            day = dt.date(2025, 1, 1) + dt.timedelta(days=d)
            temp = None if rng.random() < 0.15 else round(20 + 10 * rng.random(), 1)
            row = (1000 + s, day, temp, None if rng.random() < 0.2 else 60.0 + d % 7, base + dt.timedelta(hours=d))
            rows.append(row)
            if rng.random() < 0.3:
                rows.append(row)  # exact copy
            if rng.random() < 0.2:
                rows.append((row[0], day, None, 99.0, base + dt.timedelta(days=200 + d)))  # later revision
    return rows


def test_current_rows_ignore_order_and_partitioning(spark):
    rows = _log()
    a = current_daily(spark.createDataFrame(rows, SCHEMA))
    shuffled = list(rows)
    random.Random(3).shuffle(shuffled)
    b = current_daily(spark.createDataFrame(shuffled, SCHEMA).repartition(5))
    assert_same(spark_rows(b), spark_rows(a), ["station_id", "datetime"])
    # the latest revision wins whole, nulls included
    latest = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in latest or r[4] > latest[k][4]:
            latest[k] = r
    got = {(r["station_id"], r["datetime"]): r for r in spark_rows(a)}
    assert got.keys() == latest.keys()
    assert all(got[k]["temp"] == latest[k][2] and got[k]["humidity"] == latest[k][3] for k in got)


def test_upsert_is_idempotent(spark):
    history = current_daily(spark.createDataFrame(_log(1), SCHEMA)).drop("loaded_at")
    batch = current_daily(spark.createDataFrame(_log(2, days=50), SCHEMA)).drop("loaded_at")
    once = upsert(history, batch, ["station_id", "datetime"])
    twice = upsert(once, batch, ["station_id", "datetime"])
    assert_same(spark_rows(twice), spark_rows(once), ["station_id", "datetime"])


def test_window_features_do_not_read_later_rows(spark):
    cur = current_daily(spark.createDataFrame(_log(4), SCHEMA))
    cols = lag_diff_roll(F.col("temp"), "temp_", [1, 2, 3, 5, 7], [3, 7, 14, 21, 30])
    before = spark_rows(cur.select("station_id", "datetime", *cols).where(F.col("datetime") < "2025-01-25"))
    changed = cur.withColumn("temp", F.when(F.col("datetime") >= "2025-01-25", F.lit(-99.0)).otherwise(F.col("temp")))
    after = spark_rows(changed.select("station_id", "datetime", *cols).where(F.col("datetime") < "2025-01-25"))
    assert_same(after, before, ["station_id", "datetime"])


def test_interpolation_keeps_values_and_fills_between(spark):
    rows = [(1, dt.date(2025, 1, d), None, v, dt.datetime(2026, 1, 1)) for d, v in
            [(1, None), (2, 10.0), (3, None), (4, None), (5, 16.0), (6, None)]]
    rows.append((2, dt.date(2025, 1, 1), 5.0, None, dt.datetime(2026, 1, 1)))  # a station with no humidity at all
    out = {(r["station_id"], r["datetime"].day): r["humidity"]
           for r in spark_rows(interpolate(spark.createDataFrame(rows, SCHEMA), ["humidity"], passthrough=["temp"]))}
    assert [out[(1, d)] for d in range(1, 7)] == [10.0, 10.0, 12.0, 14.0, 16.0, 16.0]
    assert out[(2, 1)] is None


@pytest.mark.parametrize("days", [1, 3, 40, 5000])
def test_long_series_in_buckets_give_the_same_results(spark, days):
    rng = random.Random(days)
    rows = [(s, dt.date(2024, 1, 1) + dt.timedelta(i), rng.choice([None, 30.0, 36.0, 37.0, 38.0, 39.0]), rng.choice([None, None, None, float(i)]), dt.datetime(2026, 1, 1))
            for s in range(4) for i in range(200) if rng.random() < 0.9 and not (s == 3 and i % 50)]
    table = spark.createDataFrame(rows, SCHEMA)
    key = ["station_id", "start_date"]
    assert_same(spark_rows(long_series.run_spans(table, days, "temp", 35.0, 3)), spark_rows(run_spans(table, "temp", 35.0, 3)), key)
    key = ["station_id", "datetime"]
    found = long_series.interpolate(table, ["humidity"], days, passthrough=["temp"])
    assert_same(spark_rows(found), spark_rows(interpolate(table, ["humidity"], passthrough=["temp"])), key)
