"""Streams against batch SQL, stream results across micro-batch splits, and the refresh job."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import landed_plain as plain
from conftest import assert_same, data_dir, duck, duck_rows, spark_rows
from isobar.plans import streaming as ST
from isobar.plans.common import continued_root
from isobar.streaming import streams

FOLDERS = ["sf0.001", "odd"]

FIRST_COPY_DAYS_SQL = """
WITH f AS (SELECT * FROM hourly_obs WHERE datetime IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY fetched_at, batch_id) = 1)
SELECT station_id, CAST(datetime AS DATE) AS date, count(*) AS n_hours,
       avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, stddev_samp(temp) AS temp_std,
       avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std,
       avg(windspeed) AS windspeed_mean, max(windspeed) AS windspeed_max, coalesce(sum(precip), 0) AS precip_sum,
       avg(pressure) AS pressure_mean, avg(cloudcover) AS cloudcover_mean, avg(feelslike) AS feelslike_mean,
       avg(dew) AS dew_mean, avg(precipprob) AS precipprob_mean
FROM f GROUP BY station_id, CAST(datetime AS DATE)
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_hourly_to_daily_matches_batch(spark, folder):
    got = spark_rows(ST.stream_hourly_to_daily(spark, data_dir(folder)))
    assert_same(got, duck_rows(duck(data_dir(folder)), FIRST_COPY_DAYS_SQL), ["station_id", "date"])


def test_stream_hourly_independent_of_batches(spark):
    d = data_dir("odd")
    src = tempfile.mkdtemp(prefix="isobar-stream-src-")
    hourly = spark.read.parquet(os.path.join(d, "hourly_obs.parquet"))
    # split the log into several files by fetch day so the stream sees several micro-batches
    (hourly.withColumn("part", F.pmod(F.dayofyear("fetched_at"), F.lit(4)))
     .repartition(4, "part").drop("part").write.parquet(os.path.join(src, "log")))
    out = streams.hourly_rollup_stream(spark, os.path.join(src, "log"), hourly.schema, os.path.join(src, "run"))
    assert_same(spark_rows(out), duck_rows(duck(d), FIRST_COPY_DAYS_SQL), ["station_id", "date"])


def test_closed_days_are_emitted_once_even_after_a_stop(spark, tmp_path, monkeypatch):
    d = data_dir("sf0.001")
    hourly = spark.read.parquet(f"{d}/hourly_obs.parquet")
    log, run = str(tmp_path / "log"), str(tmp_path / "run")
    cuts = hourly.select(F.unix_seconds("fetched_at").alias("t")).approxQuantile("t", [0.3, 0.7], 0.001)
    part = F.when(F.unix_seconds("fetched_at") < cuts[0], 0).when(F.unix_seconds("fetched_at") < cuts[1], 1).otherwise(2)
    for i in range(3):  # one file, and so one micro-batch, after another in fetch order
        hourly.where(part == i).coalesce(1).write.mode("append").parquet(log)

    publish = streams.SnapshotTable.publish

    def stop_before_second_state(self, rows, version, *args):
        if self.root.endswith("/open") and version == streams._version(1):
            raise RuntimeError("stopped for the test")
        publish(self, rows, version, *args)

    with monkeypatch.context() as m:
        m.setattr(streams.SnapshotTable, "publish", stop_before_second_state)
        with pytest.raises(Exception, match="stopped for the test"):
            streams.hourly_rollup_stream(spark, log, hourly.schema, run)
    final = streams.hourly_rollup_stream(spark, log, hourly.schema, run)

    emitted = [spark.read.parquet(f"{run}/emitted/version={streams._version(i)}") for i in range(3)]
    assert all(e.count() for e in emitted)
    closed = emitted[0].union(emitted[1]).union(emitted[2])
    still_open = spark.read.parquet(f"{run}/open/version={streams._version(2)}")
    want = duck_rows(duck(d), FIRST_COPY_DAYS_SQL)
    assert_same(spark_rows(closed.union(still_open).drop("copies", "batch")), want, ["station_id", "date"])
    assert_same(spark_rows(final), want, ["station_id", "date"])
    assert closed.where("n_hours < 24").count()  # days with missing hours close, too


HOURS = ("station_id LONG, datetime TIMESTAMP_NTZ, fetched_at TIMESTAMP, batch_id LONG, temp DOUBLE, humidity DOUBLE, windspeed DOUBLE, "
         "precip DOUBLE, pressure DOUBLE, cloudcover DOUBLE, feelslike DOUBLE, dew DOUBLE, precipprob DOUBLE")


def _hours(day: int, hours: list[int], fetched: datetime, temp: float) -> list[tuple]:
    return [(1, datetime(2024, 5, day, h), fetched, 1, temp + h, *[None] * 8) for h in hours]


def test_new_files_continue_the_stream(spark, tmp_path):
    log, run = str(tmp_path / "log"), str(tmp_path / "run")

    def add(*rows):
        spark.createDataFrame([r for part in rows for r in part], HOURS).coalesce(1).write.mode("append").parquet(log)
        found = streams.hourly_rollup_stream(spark, log, spark.read.parquet(log).schema, run).collect()
        return {r.date.day: (r.n_hours, r.temp_min) for r in found}, streams.SnapshotTable(spark, f"{run}/emitted").published_versions()

    days, versions = add(_hours(1, [*range(24)], datetime(2024, 5, 2), 10.0), _hours(2, [0, 1], datetime(2024, 5, 2, 2), 20.0))
    assert days == {1: (24, 10.0), 2: (2, 20.0)}
    # A later copy of a closed day, and the clock moves on by two weeks: day 2 closes without its other hours.
    days, versions = add(_hours(1, [3], datetime(2024, 5, 3), -9.0), _hours(16, [5], datetime(2024, 5, 16, 6), 0.0))
    assert days == {1: (24, 10.0), 2: (2, 20.0), 16: (1, 5.0)}
    emitted = [[r.date.day for r in spark.read.parquet(f"{run}/emitted/version={v}").collect()] for v in versions]
    assert emitted == [[1], [2]]
    # A first copy that comes after its day was closed still counts.
    days, versions = add(_hours(2, [7], datetime(2024, 5, 17), 0.0))
    assert days[2] == (3, 7.0) and len(versions) == 3


@pytest.mark.parametrize("table, query, job, versions", [("hourly_obs", ST.stream_hourly_to_daily, "hourly_to_daily", "emitted"),
                                                         ("landed_files", ST.stream_upsert_daily, "upsert_daily", "deltas")])
def test_small_files_share_a_micro_batch(spark, tmp_path, table, query, job, versions):
    for t in {table, "daily_obs"}:
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").repartition(4).write.parquet(f"{tmp_path}/{t}.parquet")
    assert query(spark, str(tmp_path)).count()
    root = continued_root(spark, job, f"{tmp_path}/{table}.parquet")
    assert len(streams.SnapshotTable(spark, f"{root}/{versions}").published_versions()) == 1


def test_new_landed_files_continue_the_upsert(spark, tmp_path):
    log, run = str(tmp_path / "log"), str(tmp_path / "run")
    columns = "file_id LONG, station_id LONG, kind STRING, format STRING, landed_at TIMESTAMP, http_status INT, body STRING"
    history = spark.createDataFrame([(1, date(2024, 5, 1), 1.0, datetime(2024, 5, 2)), (1, date(2024, 5, 2), 2.0, datetime(2024, 5, 9))],
                                    "station_id LONG, datetime DATE, temp DOUBLE, updated_at TIMESTAMP")
    history = history.withColumns({c: F.lit(None).cast("string" if c == "conditions" else "double") for c in streams.STREAM_DAILY_COLUMNS[3:]})

    def add(i: int, day: int, *lines: str):
        body = "\n".join(['"datetime","temp"', *lines])
        rows = spark.createDataFrame([(i, 1, "daily", "csv", datetime(2024, 5, day), 200, body)], columns)
        rows.coalesce(1).write.mode("append").parquet(log)
        found = streams.upsert_daily_stream(spark, log, rows.schema, history, run, max_deltas=1)
        return sorted((r.datetime.day, r.temp) for r in found.collect())

    assert add(1, 5, "2024-05-01,10", "2024-05-02,20", "2024-05-03,30") == [(1, 10.0), (2, 2.0), (3, 30.0)]
    assert add(2, 4, "2024-05-01,11", "2024-05-04,40") == [(1, 10.0), (2, 2.0), (3, 30.0), (4, 40.0)]
    assert add(3, 10, "2024-05-02,22") == [(1, 10.0), (2, 22.0), (3, 30.0), (4, 40.0)]
    deltas = streams.SnapshotTable(spark, f"{run}/deltas")
    assert [deltas.read(v).count() for v in deltas.published_versions()] == [3, 2, 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_upsert_daily_matches_batch(spark, folder):
    con = duck(data_dir(folder))
    files = pq.read_table(f"{data_dir(folder)}/landed_files.parquet").to_pylist()
    con.register("batch_rows", pd.DataFrame(plain.daily_rows(files)))
    cols = "temp, tempmax, tempmin, humidity, precip, cloudcover, windspeed, conditions"
    want = duck_rows(con, f"""
        WITH h AS (SELECT * FROM daily_obs QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) = 1),
        u AS (SELECT station_id, datetime, {cols}, loaded_at AS updated_at, 0 AS prio, NULL::BIGINT AS file_id FROM h
              UNION ALL
              SELECT station_id, datetime, {cols}, landed_at, 1, file_id FROM batch_rows)
        SELECT station_id, datetime, {cols}, updated_at FROM u
        QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY updated_at DESC, prio DESC, file_id DESC NULLS LAST) = 1""")
    assert_same(spark_rows(ST.stream_upsert_daily(spark, data_dir(folder))), want, ["station_id", "datetime"])


def test_stream_upsert_replay_changes_nothing(spark):
    d = data_dir("odd")
    first = spark_rows(ST.stream_upsert_daily(spark, d))
    again = spark_rows(ST.stream_upsert_daily(spark, d))
    assert_same(again, first, ["station_id", "datetime"])
