"""Approximate quartiles: each is a value of its group whose rank lies within
0.01 * n of the exact rank q * (n - 1), and they are ordered."""

from __future__ import annotations

import bisect
import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from isobar import schema
from isobar.operators.current import current_daily
from isobar.plans import history as HI
from isobar.plans.common import continued_root
from isobar.sources.snapshots import SnapshotTable


def _rank_ok(values: list[float], v: float, q: float) -> bool:
    n = len(values)
    target = q * (n - 1)
    lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
    if lo > hi:
        return False  # not a value of the group
    slack = 0.01 * n
    return hi >= math.floor(target - slack) and lo <= math.ceil(target + slack)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_describe_columns(spark, folder):
    d = data_dir(folder)
    cur = current_daily(spark.read.parquet(f"{d}/daily_obs.parquet"))
    groups = {}
    for r in spark_rows(cur.select("station_id", *schema.DAILY_MEASURES)):
        for c in schema.DAILY_MEASURES:
            if r[c] is not None:
                groups.setdefault((r["station_id"], c), []).append(r[c])
    for vals in groups.values():
        vals.sort()
    exact = {(r["station_id"], r["column"]): r for r in spark_rows(HI.describe_columns(spark, d))}
    for r in spark_rows(HI.approx_describe_columns(spark, d)):
        k = (r["station_id"], r["column"])
        e = exact[k]
        for c in ("count", "min", "max"):
            assert r[c] == e[c]
        if r["count"] == 0:
            assert r["p25"] is None and r["p50"] is None and r["p75"] is None
            continue
        assert r["mean"] == pytest.approx(e["mean"])
        assert r["p25"] <= r["p50"] <= r["p75"]
        for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(groups[k], r[c], q), (k, c, r[c])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_month_climatology(spark, folder):
    d = data_dir(folder)
    exact = {(r["station_id"], r["month"]): r for r in spark_rows(HI.month_climatology(spark, d))}
    cur = current_daily(spark.read.parquet(f"{d}/daily_obs.parquet")).where(F.col("temp").isNotNull())
    by_month, by_station = {}, {}
    for r in spark_rows(cur.select("station_id", "datetime", "temp")):
        by_month.setdefault((r["station_id"], r["datetime"].month), []).append(r["temp"])
        by_station.setdefault(r["station_id"], []).append(r["temp"])
    for vals in list(by_month.values()) + list(by_station.values()):
        vals.sort()
    for r in spark_rows(HI.approx_month_climatology(spark, d)):
        k = (r["station_id"], r["month"])
        e = exact[k]
        for c in ("fallback", "n", "min", "max"):
            assert r[c] == e[c]
        if not r["n"]:
            continue
        vals = by_station[k[0]] if r["fallback"] else by_month[k]
        assert r["p25"] <= r["p75"]
        assert _rank_ok(vals, r["p25"], 0.25) and _rank_ok(vals, r["p75"], 0.75)


def _check_quantiles(found, rows):
    groups = {}
    for r in rows:
        for c in schema.DAILY_MEASURES:
            if r[c] is not None:
                groups.setdefault((r["station_id"], c, r["datetime"].month), []).append(r[c])
    assert len(found) == len(groups)
    for r in found:
        values = sorted(groups[r["station_id"], r["column"], r["month"]])
        assert (r["n"], r["min"], r["max"]) == (len(values), values[0], values[-1]) and r["mean"] == pytest.approx(sum(values) / len(values))
        assert all(_rank_ok(values, r[c], q) for q, c in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")))


def test_sketches_of_new_rows_touch_only_their_months(spark, tmp_path):
    daily = spark.read.parquet(f"{data_dir('odd')}/daily_obs.parquet")
    cut = daily.select(F.unix_seconds("loaded_at").alias("t")).approxQuantile("t", [0.97], 0.001)[0]
    path = str(tmp_path / "daily_obs.parquet")
    late = F.unix_seconds("loaded_at") > cut
    for part in (~late, late):
        daily.where(part).write.mode("append").parquet(path)
        stored = spark.read.parquet(path)
        _check_quantiles(spark_rows(HI.measure_quantiles(spark, str(tmp_path))), spark_rows(current_daily(stored)))
    versions = SnapshotTable(spark, f"{continued_root(spark, 'measure_quantiles', path)}/deltas")
    first, second = (versions.read(v).select("station_id", "month").distinct() for v in versions.published_versions())
    touched = daily.where(late & F.col("datetime").isNotNull()).select("station_id", F.trunc("datetime", "MM")).distinct()
    assert second.exceptAll(touched).count() == touched.exceptAll(second).count() == 0 and second.count() < first.count()
    HI.measure_quantiles(spark, str(tmp_path))
    assert len(versions.published_versions()) == 2  # nothing new, nothing written
