"""CSV round trip of the daily table, missing files, column aliases and range presets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import assert_same, data_dir, spark_rows
from isobar.jobs.refresh import plan_ranges
from isobar.operators.clean import canonical_columns, preset_range
from isobar.operators.current import current_daily
from isobar.sources import tables


def test_csv_round_trip(spark):
    d = data_dir("odd")
    stored = spark.read.parquet(os.path.join(d, "daily_obs.parquet")).select(*tables.daily_schema().fieldNames())
    out = os.path.join(tempfile.mkdtemp(prefix="isobar-csv-"), "daily")
    tables.write_snapshot(stored, out, "csv")
    back = tables.read_observations(spark, [out])
    assert back.schema == tables.daily_schema()
    key = ["station_id", "datetime", "loaded_at", "temp", "tempmax", "humidity", "conditions", "description"]
    assert_same(spark_rows(back), spark_rows(stored), key)


def test_missing_file_gives_empty_typed_table(spark):
    df = tables.read_observations(spark, ["/nonexistent/isobar/daily.csv"])
    assert df.count() == 0 and df.schema == tables.daily_schema()


def test_canonical_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0)], [" temp_min ", "temp_max", "wind", "tempmax"])
    out = canonical_columns(df)
    row = out.collect()[0].asDict()
    assert row["tempmin"] == 1.0 and row["tempmax"] == 4.0 and row["windspeed"] == 3.0


def test_presets(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 15),)], ["end"])
    got = {}
    for p in ("last_30_days", "last_90_days", "year_to_date"):
        start, _ = preset_range(F.col("end"), p)
        got[p] = df.select(start).collect()[0][0]
    assert got == {"last_30_days": dt.date(2024, 2, 15), "last_90_days": dt.date(2023, 12, 17),
                   "year_to_date": dt.date(2024, 1, 1)}


def test_plan_modes(spark):
    d = data_dir("sf0.001")
    st = tables.stations(spark, d)
    cur = current_daily(tables.daily_obs(spark, d))
    back = spark_rows(plan_ranges(st, cur, "2027-01-01", days_back=30))
    assert {r["planned_start"] for r in back} == {dt.date(2026, 12, 2)}
    since = spark_rows(plan_ranges(st, cur, "2027-01-01", since="2026-06-01"))
    assert {r["planned_start"] for r in since} == {dt.date(2026, 6, 1)}
