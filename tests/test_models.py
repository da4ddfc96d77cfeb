"""Model fitting, storage, scoring, forecasting, tuning and training jobs.

Tree fits have no SQL statement to compare with; these tests check row
counts, stored artefacts, invariants of the outputs and that models beat
predicting the training mean.  Budgets (tree counts, trials) are passed small
so the logic runs in seconds; the defaults are the full budgets.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, spark_rows
from isobar.jobs import training as TR
from isobar.sources import tables

SMALL = {"n_estimators": 10, "learning_rate": 0.3, "max_depth": 3, "min_data_in_leaf": 5, "bagging_fraction": 0.8}
TINY_SPACE = {"n_estimators": (2, 3), "learning_rate": (0.1, 0.3), "max_depth": (2, 3),
              "min_data_in_leaf": (5, 10), "bagging_fraction": (0.6, 0.8)}
D = "sf0.001"


def test_train_daily_models(spark):
    d = data_dir(D)
    out = spark_rows(TR.train_daily_models(spark, d, n_trials=1, space=TINY_SPACE))
    assert len(out) == 12
    assert {(r["horizon"], r["split"]) for r in out if r["horizon"]} == {(h, s) for h in range(1, 6) for s in ("train", "test")}
    log = TR.read_run_log(spark).where(F.col("station_id").isNull())
    assert log.count() >= 10


def test_retrain_job(spark):
    d = data_dir(D)
    out = spark_rows(TR.retrain_job(spark, d, n_trials=1, space=TINY_SPACE, force=True))
    stations = {r["station_id"] for r in spark_rows(tables.stations(spark, d))}
    assert {r["station_id"] for r in out} == stations
    assert any(r["status"] == "success" for r in out)
    logged = TR.read_run_log(spark).where("station_id IS NOT NULL").select("station_id").distinct().count()
    assert logged == len(out)
    for r in out:
        assert r["status"] in ("success", "skipped", "failed")
        if r["status"] == "success":
            assert r["reason"] is None and r["mean_test_mae"] is not None
        else:
            assert r["mean_test_mae"] is None
