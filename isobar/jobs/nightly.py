"""Nightly job: refresh every station's history, forecast from it, and publish both together."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.jobs.refresh import DEFAULT_AS_OF, refreshed_rows
from isobar.ml import features as MF
from isobar.ml import stored_trees as ST
from isobar.plans.modelling import with_fallback
from isobar.session import warehouse_dir
from isobar.sources import tables
from isobar.sources.snapshots import exists, input_fingerprint, write_text
from isobar.sources.tables import table_path

INPUTS = ("stations", "daily_obs", "landed_files", "model_runs", "model_trees")


def nightly_forecasts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Five days of forecasts for every station, from its newest landed day.

    The refreshed history and the forecasts are written first; a manifest that
    names both is written last, and readers follow only manifests.  A rerun
    after a stop has the same version and writes the same files again.
    """
    root = f"{warehouse_dir(spark)}/nightly"
    version = input_fingerprint(spark, [table_path(data_dir, t) for t in INPUTS], {"job": "nightly_forecasts", "as_of": as_of})
    history_path, forecast_path, manifest = f"{root}/history/version={version}", f"{root}/forecasts/version={version}", f"{root}/_published/{version}"
    if not exists(spark, manifest):
        _, before, merged = refreshed_rows(spark, data_dir, as_of)
        merged.sortWithinPartitions("station_id", "datetime").write.mode("overwrite").parquet(history_path)
        history = spark.read.schema(merged.schema).parquet(history_path)
        forecasts = station_forecasts(spark, data_dir, history, before, as_of).withColumn("history", F.lit(history_path))
        forecasts.write.mode("overwrite").parquet(forecast_path)
        write_text(spark, manifest, json.dumps({"history": history_path, "forecasts": forecast_path}))
    return spark.read.parquet(forecast_path).drop("history")


def station_forecasts(spark: SparkSession, data_dir: str, history: DataFrame, before: DataFrame, as_of: str) -> DataFrame:
    """Forecasts of the refreshed ``history``, with the last day and the number of dates it gained over ``before``."""
    current = history.select("station_id", "datetime", *MF.source_columns())
    models = ST.forecast_latest(current, tables.model_runs(spark, data_dir), tables.model_trees(spark, data_dir))
    rows = with_fallback(tables.stations(spark, data_dir), current, models, as_of)
    days = lambda table: table.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"), F.max("datetime").alias("data_until"))
    gained = days(history).join(days(before).select("station_id", F.col("n").alias("n_before")), "station_id", "left")
    gained = gained.select("station_id", "data_until", (F.col("n") - F.coalesce("n_before", F.lit(0))).alias("new_dates"))
    columns = [c for c in rows.columns if c not in ("station_id", "horizon")]
    return rows.join(gained, "station_id", "left").select(
        "station_id", "horizon", "data_until", F.coalesce("new_dates", F.lit(0)).cast("long").alias("new_dates"), *columns)
