"""Training jobs: tuned daily models, hourly-based models, and per-station retraining.

Each job composes the library's operators: current rows, chronological split,
expanding folds, seeded search, per-horizon fits, metrics.  Outputs that must
survive the job (model bundles, trials, run-log rows) are written with ids
derived from the inputs, so a rerun after a stop overwrites its own partial
output and never duplicates run-log rows; bundles are loadable only once
their manifest, written last, exists.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import random
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isobar import schema
from isobar.ml import features as MF
from isobar.ml import models as MM
from isobar.ml import tuning as TU
from isobar.operators import evaluation as EV
from isobar.operators import hourly as HO
from isobar.operators import monitor as MON
from isobar.operators.current import current_daily, upsert
from isobar.plans.ingest import landed_daily_batch
from isobar.plans.modelling import TEMP_FEATURES, current_for_models
from isobar.session import checkpoint_dir, warehouse_dir
from isobar.sources import tables
from isobar.sources.snapshots import SnapshotTable, exists, input_fingerprint
from isobar.sources.tables import table_path

METRIC_SCHEMA = "horizon INT, split STRING, n_rows BIGINT, mae DOUBLE, mse DOUBLE, rmse DOUBLE, r2 DOUBLE"
RUN_LOG_SCHEMA = ("run_id BIGINT, station_id BIGINT, horizon INT, trained_at TIMESTAMP, status STRING, split STRING, "
                  "n_rows BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE, model_uri STRING, params STRING")
DEFAULT_AS_OF = "2027-01-01"

# Search space of the hourly-based model: up to 2000 trees with early
# stopping, the learning rate on a log scale, per-node feature sampling and a
# minimum split gain.
HOURLY_SPACE = {"n_estimators": 2000, "learning_rate": (0.001, 0.02), "max_depth": (3, 6),
                "min_data_in_leaf": (50, 150), "bagging_fraction": (0.4, 0.7), "feature_fraction": (0.4, 0.7),
                "min_gain_to_split": (0.01, 0.2)}


def run_id_of(fingerprint: str, series: str) -> int:
    """A run id derived from the job's inputs and the series, stable across reruns."""
    return int(hashlib.sha256((fingerprint + series).encode("utf-8")).hexdigest()[:12], 16)


def append_run_log(spark: SparkSession, run_id: int, rows: list[tuple]) -> None:
    """Write this run's log rows as its own partition; a rerun replaces them."""
    write_run_log(spark.createDataFrame(rows, RUN_LOG_SCHEMA), run_id)


def write_run_log(rows: DataFrame, run_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{warehouse_dir(rows.sparkSession)}/run_log/run_id={run_id}")


def read_run_log(spark: SparkSession) -> DataFrame:
    return spark.read.parquet(f"{warehouse_dir(spark)}/run_log")


def _metric_rows(predictions: DataFrame, label: str, h: int) -> list[tuple]:
    agg = predictions.groupBy("split").agg(*EV.metric_aggregates(F.col("prediction"), F.col(label))).collect()
    return [(h, r["split"], int(r["n"]), r["mae"], r["mse"], r["rmse"], r["r2"]) for r in agg]


def _with_means(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    per_h = spark.createDataFrame(rows, METRIC_SCHEMA)
    means = per_h.groupBy("split").agg(F.sum("n_rows").alias("n_rows"), *[F.avg(c).alias(c) for c in EV.METRICS])
    cols = ["horizon", "split", "n_rows", *EV.METRICS]
    return per_h.select(*cols).unionByName(means.withColumn("horizon", F.lit(None).cast("int")).select(*cols))


def train_daily(spark: SparkSession, cur: DataFrame, uri: str, n_trials: int, seed: int,
                space: dict | None = None, threads: int = 8) -> tuple[list[tuple], list[dict], dict]:
    """Search, refit the best candidate per horizon on all training rows, evaluate on test rows.

    Returns (metric rows, trial records, manifest).
    """
    folds = TU.build_folds(spark, cur)
    records = TU.search(folds, schema.HORIZONS, n_trials, seed, threads, space)
    best = {r["horizon"]: json.loads(r["params"]) for r in records if r["best"]}
    positioned = EV.with_position(cur)
    training = positioned.where(F.col("position") < EV.train_cut(F.col("n_rows"))).drop("position", "n_rows")
    spec = MF.fit_spec(training)
    names = MF.feature_names(spec)
    # Training rows are built from training rows alone, so they know nothing of the test rows.
    whole = MF.build_matrix(cur, spec).withColumn("split", EV.split_label(F.col("position"), F.col("n_rows")))
    matrix = MF.build_matrix(training, spec).withColumn("split", F.lit("train")).unionByName(
        whole.where(F.col("split") == "test"))
    rows = MM.prepare_training(matrix, names, MF.TARGETS, TEMP_FEATURES, spark)

    def one(h: int):
        label = f"temp_lead_{h}"
        params = best.get(h, dict(MM.GBT_DEFAULTS))
        data = MM.with_change(rows, label)
        model = MM.fit_rounds(data.where(F.col("split") == "train"), names, MM.DELTA, params)
        return h, model, params, _metric_rows(MM.as_forecast(model.transform(data)), label, h)

    with ThreadPoolExecutor(max_workers=len(schema.HORIZONS)) as pool:
        fitted = list(pool.map(one, schema.HORIZONS))
    manifest = {"features": names, "spec": spec.to_json(), "target": MM.TARGET_KIND,
                "horizons": {str(h): {"params": p} for h, _, p, _ in fitted}}
    MM.save_bundle(spark, uri, {h: m for h, m, _, _ in fitted}, manifest)
    metric_rows = [r for _, _, _, rs in fitted for r in rs]
    return metric_rows, records, manifest


def _mean(values: list) -> float | None:
    vals = [v for v in values if v is not None]
    return sum(vals) / len(vals) if vals else None


def train_daily_models(spark: SparkSession, data_dir: str, n_trials: int = 35, seed: int = 42,
                       as_of: str = DEFAULT_AS_OF, space: dict | None = None) -> DataFrame:
    """Tuned per-horizon daily models pooled over stations; train and test metrics
    per horizon plus the mean over horizons.  Saves the bundle, the trials and
    the run-log rows."""
    fp = input_fingerprint(spark, [table_path(data_dir, "daily_obs")],
                           {"job": "train_daily", "n_trials": n_trials, "seed": seed, "space": space})
    run_id = run_id_of(fp, "pooled")
    uri = MM.bundle_uri("pooled", run_id)
    metrics = SnapshotTable(spark, f"{warehouse_dir(spark)}/training/daily_metrics")
    if not metrics.is_published(fp):
        rows, records, _ = train_daily(spark, current_for_models(spark, data_dir), uri, n_trials, seed, space)
        trials = spark.createDataFrame([(r["horizon"], r["trial"], r["params"], r["score"], r["best"], r["mae"],
                                         r["rmse"], r["r2"], r["train_mae"], r["train_rmse"], r["train_r2"])
                                        for r in records],
                                       "horizon INT, trial INT, params STRING, score DOUBLE, best BOOLEAN, "
                                       "valid_mae DOUBLE, valid_rmse DOUBLE, valid_r2 DOUBLE, "
                                       "train_mae DOUBLE, train_rmse DOUBLE, train_r2 DOUBLE")
        SnapshotTable(spark, f"{warehouse_dir(spark)}/trials/train_daily").publish(trials, fp)
        best = {r["horizon"]: r["params"] for r in records if r["best"]}
        log = [(run_id, None, h, _ts(as_of), "success", split, n, mae, rmse, r2, f"{uri}/temp_lead_{h}", best.get(h))
               for h, split, n, mae, _mse, rmse, r2 in rows]
        append_run_log(spark, run_id, log)
        metrics.publish(spark.createDataFrame(rows, METRIC_SCHEMA), fp)
    return _with_means(spark, [tuple(r) for r in metrics.read(fp).collect()])


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text if "T" in text or " " in text else text + "T00:00:00")


def hourly_features(days: DataFrame, h: int) -> tuple[DataFrame, list[str]]:
    """Day-level features of hourly rollups and the feature names horizon ``h`` uses:
    same-day aggregates, day features and the temperature lags of ``h``."""
    rollup = [c for c in HO.DAILY_ROLLUP_COLUMNS if c != "n_hours"]
    names = rollup + HO.DAY_FEATURES + [f"temp_lag_{k}" for k in HO.temp_lags_for(h)]
    return HO.day_features(days), names


def _sample_hourly(n: int, seed: int, space: dict) -> list[dict]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        lo, hi = space["learning_rate"]
        out.append({"n_estimators": space["n_estimators"],
                    "learning_rate": round(math.exp(rng.uniform(math.log(lo), math.log(hi))), 6),
                    "max_depth": rng.randint(*space["max_depth"]),
                    "min_data_in_leaf": rng.randint(*space["min_data_in_leaf"]),
                    "bagging_fraction": round(rng.uniform(*space["bagging_fraction"]), 4),
                    "feature_fraction": round(rng.uniform(*space["feature_fraction"]), 4),
                    "min_gain_to_split": round(rng.uniform(*space["min_gain_to_split"]), 4), "seed": 42})
    return out


def train_hourly_models(spark: SparkSession, data_dir: str, n_trials: int = 30, seed: int = 42,
                        patience_search: int = 30, patience_final: int = 50, space: dict | None = None,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-horizon models on hourly observations rolled up to days, targeting the
    stored daily mean temperature 1..5 calendar days later; train/test gap table.
    Saves one model per horizon and appends the metrics to the run log.

    A row trains a model only if its target day lies in the same part or an earlier one.
    """
    space = {**HOURLY_SPACE, **(space or {})}
    fp = input_fingerprint(spark, [table_path(data_dir, t) for t in ("hourly_obs", "daily_obs")],
                           {"job": "train_hourly", "n_trials": n_trials, "seed": seed, "space": space,
                            "patience": [patience_search, patience_final]})
    run_id = run_id_of(fp, "hourly")
    uri = MM.bundle_uri("hourly", run_id)
    checkpoint_dir(spark)
    log = tables.hourly_obs(spark, data_dir).select(
        "station_id", "datetime", "fetched_at", "batch_id", "temp", "humidity", "windspeed", "precip", "pressure",
        "cloudcover", "feelslike", "dew", "precipprob")
    days = HO.current_days(log).checkpoint(eager=True)
    daily = current_daily(tables.daily_obs(spark, data_dir).select("station_id", "datetime", "loaded_at", "temp"))
    split = MF.split_column(F.col("position"), F.col("n_rows"))
    station = Window.partitionBy("station_id")
    day_split = (EV.with_position(days.select("station_id", "date"), ts="date").withColumn("split", split)
                 .withColumn("valid_start", F.min(F.when(F.col("split") != "fit", F.col("date"))).over(station))
                 .withColumn("test_start", F.min(F.when(F.col("split") == "test", F.col("date"))).over(station)))

    def one(h: int):
        feats, names = hourly_features(days, h)
        pairs = HO.calendar_horizon_pairs(feats, daily, [h], keep=names)
        data = (pairs.join(day_split, ["station_id", "date"]).dropna(subset=names + ["target"])
                .select("station_id", "date", "target_date", "split", "valid_start", "test_start", *names, "target")
                .checkpoint(eager=True))
        train = data.where((F.col("split") != "test") & (F.col("target_date") < F.col("test_start")))
        early = train.where((F.col("split") == "fit") & (F.col("target_date") < F.col("valid_start")))
        valid = train.where(F.col("split") == "valid")
        candidates = _sample_hourly(max(1, n_trials), seed + h, space)
        best_params, best_mae = candidates[0], None
        # Histories too short for a part of their own before validation cannot rank candidates.
        for params in [] if early.isEmpty() else candidates:
            rounds = MM.choose_rounds(early, valid, names, "target", params, patience_search)
            model = MM.fit_rounds(early, names, "target", params, rounds)
            mae = MM.metrics_of(model.transform(valid), "target")["mae"]
            if mae is not None and (best_mae is None or mae < best_mae):
                best_params, best_mae = params, mae
        rounds = MM.choose_rounds(early, valid, names, "target", best_params, patience_final)
        model = MM.fit_rounds(train, names, "target", best_params, rounds)
        scored = train.withColumn("split", F.lit("train")).unionByName(data.where(F.col("split") == "test"))
        return h, model, names, best_params, _metric_rows(model.transform(scored), "target", h)

    with ThreadPoolExecutor(max_workers=len(schema.HORIZONS)) as pool:
        fitted = list(pool.map(one, schema.HORIZONS))
    MM.save_bundle(spark, uri, {h: model for h, model, *_ in fitted}, {
        "source": "hourly", "horizons": {str(h): {"features": names, "params": params} for h, _, names, params, _ in fitted}})
    append_run_log(spark, run_id, [
        (run_id, None, h, _ts(as_of), "success", part, n, mae, rmse, r2, f"{uri}/temp_lead_{h}", json.dumps(params, sort_keys=True))
        for _, _, _, params, rows in fitted for h, part, n, mae, _mse, rmse, r2 in rows])
    return EV.gap_table(spark.createDataFrame([r for *_, rows in fitted for r in rows], METRIC_SCHEMA))


def retrain_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, force: bool = False,
                min_new_samples: int = 30, date_threshold_days: int = 7, n_trials: int = 35,
                space: dict | None = None, station_threads: int = 4) -> DataFrame:
    """Per station: report drift, gate on the retrain trigger (unless forced),
    merge and validate, retrain the horizon models on the merged rows, store
    them and log the outcome."""
    stations = tables.stations(spark, data_dir).select("station_id")
    history = current_daily(tables.daily_obs(spark, data_dir))
    batch = landed_daily_batch(spark, data_dir)
    fp = input_fingerprint(spark, [table_path(data_dir, t) for t in ("stations", "daily_obs", "landed_files")],
                           {"job": "retrain", "as_of": as_of, "force": force, "n_trials": n_trials, "space": space})
    root = f"{warehouse_dir(spark)}/retrain/{fp}"
    drift = MON.detect_drift(history, batch, schema.DRIFT_COLUMNS)
    SnapshotTable(spark, f"{root}/drift").publish(drift, "report")
    trigger = MON.retrain_trigger(history, batch, schema.REQUIRED_TRIGGER_COLUMNS,
                                  min_new=min_new_samples, min_days=date_threshold_days)
    merged = upsert(history.select(*schema.DAILY_COLUMNS), batch.withColumn("loaded_at", F.col("landed_at")).drop(
        "file_id", "landed_at"), ["station_id", "datetime"])
    merged = merged.select(*schema.DAILY_COLUMNS)
    candidate = spark.read.parquet(SnapshotTable(spark, f"{root}/candidate").publish(merged, "snapshot"))
    quality = MON.validate_quality(candidate, schema.REQUIRED_QUALITY_COLUMNS)
    # Only stations whose merged rows pass are published, and only those train.
    passed = candidate.join(quality.where("valid").select("station_id"), "station_id", "left_semi")
    merged = spark.read.parquet(SnapshotTable(spark, f"{root}/merged").publish(passed, "snapshot"))
    new_rows = (batch.select("station_id", "datetime").distinct()
                .join(history.select("station_id", "datetime"), ["station_id", "datetime"], "left_anti")
                .groupBy("station_id").agg(F.count(F.lit(1)).alias("new_rows")))
    merged_rows = candidate.groupBy("station_id").agg(F.count(F.lit(1)).alias("merged_rows"))
    gates = (stations.join(trigger.select("station_id", "retrain", F.col("reason").alias("t_reason")), "station_id", "left")
             .join(quality.select("station_id", "valid", F.col("reason").alias("q_reason")), "station_id", "left")
             .join(new_rows, "station_id", "left").join(merged_rows, "station_id", "left"))
    triggered = F.lit(True) if force else F.coalesce(F.col("retrain"), F.lit(False))
    status = (F.when(~triggered, F.lit("skipped")).when(~F.coalesce(F.col("valid"), F.lit(False)), F.lit("failed"))
              .otherwise(F.lit("train")))
    reason = (F.when(~triggered, F.coalesce(F.col("t_reason"), F.lit("no_new_data")))
              .when(~F.coalesce(F.col("valid"), F.lit(False)), F.coalesce(F.col("q_reason"), F.lit("empty"))))
    decided = gates.select("station_id", status.alias("status"), reason.alias("reason"),
                           F.coalesce("new_rows", F.lit(0)).cast("long").alias("new_rows"),
                           F.coalesce("merged_rows", F.lit(0)).cast("long").alias("merged_rows"))
    gate_run = run_id_of(fp, "gates")
    missing = {c: F.lit(None) for c in ("horizon", "split", "n_rows", "mae", "rmse", "r2", "model_uri")}
    values = {**missing, "run_id": F.lit(gate_run), "trained_at": F.lit(_ts(as_of)), "station_id": F.col("station_id"),
              "status": F.col("status"), "params": F.to_json(F.struct("reason"))}
    fields = StructType.fromDDL(RUN_LOG_SCHEMA).fields
    write_run_log(decided.where(F.col("status") != "train").select(
        *[values[f.name].cast(f.dataType).alias(f.name) for f in fields]), gate_run)
    # Only the stations that train come to the driver: each needs its own fits.
    eligible = [r["station_id"] for r in decided.where(F.col("status") == "train").select("station_id").collect()]

    def train_station(sid) -> tuple:
        run_id = run_id_of(fp, str(sid))
        uri = MM.bundle_uri(str(sid), run_id)
        log_path = f"{warehouse_dir(spark)}/run_log/run_id={run_id}"
        if MM.bundle_complete(spark, uri) and exists(spark, log_path):
            test = spark.read.parquet(log_path).where(F.col("split") == "test").agg(
                F.avg("mae"), F.avg("rmse"), F.avg("r2")).collect()[0]
            return (sid, "success", None, test[0], test[1], test[2])
        try:
            station_rows = merged.where(F.col("station_id") == sid).select(
                "station_id", "datetime", *MF.source_columns())
            rows, records, _ = train_daily(spark, station_rows, uri, n_trials, 42, space)
            test = [r for r in rows if r[1] == "test"]
            mean = [_mean([r[i] for r in test]) for i in (3, 5, 6)]
            best = {r["horizon"]: r["params"] for r in records if r["best"]}
            append_run_log(spark, run_id, [(run_id, sid, h, _ts(as_of), "success", split, n, mae, rmse, r2,
                                            f"{uri}/temp_lead_{h}", best.get(h))
                                           for h, split, n, mae, _mse, rmse, r2 in rows])
            return (sid, "success", None, *mean)
        except Exception as exc:
            append_run_log(spark, run_id, [(run_id, sid, None, _ts(as_of), "error", None, None, None, None, None,
                                            None, json.dumps({"error": type(exc).__name__}))])
            return (sid, "error", type(exc).__name__, None, None, None)

    # Stations train concurrently from a bounded pool of driver threads; each
    # station's fits are themselves distributed Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, station_threads)) as pool:
        trained = list(pool.map(train_station, eligible))
    outcome = spark.createDataFrame(trained, "station_id BIGINT, t_status STRING, t_reason STRING, "
                                             "mean_test_mae DOUBLE, mean_test_rmse DOUBLE, mean_test_r2 DOUBLE")
    joined = decided.join(outcome, "station_id", "left")
    done = F.col("status") == "train"
    return joined.select("station_id", F.when(done, F.col("t_status")).otherwise(F.col("status")).alias("status"),
                         F.when(done, F.col("t_reason")).otherwise(F.col("reason")).alias("reason"),
                         "new_rows", "merged_rows", "mean_test_mae", "mean_test_rmse", "mean_test_r2")
