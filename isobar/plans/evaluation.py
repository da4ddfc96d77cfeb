"""Evaluation queries: chronological split, expanding folds, persistence and
seasonal-formula backtests, pooled horizon metrics and the train/test gap."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import schema
from isobar.operators import evaluation as EV
from isobar.plans.common import CURRENT_DAILY_SQL, current_daily_rows_of

W_SQL = "PARTITION BY station_id ORDER BY datetime"


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's first 80% of current rows in time order train, the rest test."""
    cur = EV.with_position(current_daily_rows_of(spark, data_dir, columns=[]))
    return cur.select("station_id", "datetime", "position",
                      EV.split_label(F.col("position"), F.col("n_rows")).alias("split"))


CHRONOLOGICAL_SPLIT_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
p AS (SELECT station_id, datetime, CAST(row_number() OVER ({W_SQL}) - 1 AS INTEGER) AS position,
             count(*) OVER (PARTITION BY station_id) AS n FROM cur)
SELECT station_id, datetime, position, CASE WHEN position < (4 * n) // 5 THEN 'train' ELSE 'test' END AS split FROM p
"""


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding-window folds per station over its training rows."""
    cur = EV.with_position(current_daily_rows_of(spark, data_dir, columns=[]))
    return EV.expanding_folds(cur)


EXPANDING_FOLDS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
p AS (SELECT station_id, datetime, row_number() OVER ({W_SQL}) - 1 AS pos, count(*) OVER (PARTITION BY station_id) AS big_n FROM cur),
tr AS (SELECT *, (4 * big_n) // 5 AS n, ((4 * big_n) // 5) // 5 AS t FROM p WHERE pos < (4 * big_n) // 5),
folds AS (SELECT DISTINCT station_id, n, t, f.fold FROM tr JOIN (SELECT unnest(range(0, 4)) AS fold) f ON true WHERE t >= 1)
SELECT f.station_id, CAST(f.fold AS INTEGER) AS fold, f.n - (4 - f.fold) * f.t AS n_train, f.t AS n_valid,
       min(tr.datetime) FILTER (WHERE tr.pos < f.n - (4 - f.fold) * f.t) AS train_start,
       max(tr.datetime) FILTER (WHERE tr.pos < f.n - (4 - f.fold) * f.t) AS train_end,
       min(tr.datetime) FILTER (WHERE tr.pos >= f.n - (4 - f.fold) * f.t AND tr.pos < f.n - (3 - f.fold) * f.t) AS valid_start,
       max(tr.datetime) FILTER (WHERE tr.pos >= f.n - (4 - f.fold) * f.t AND tr.pos < f.n - (3 - f.fold) * f.t) AS valid_end
FROM folds f JOIN tr ON tr.station_id = f.station_id
GROUP BY f.station_id, f.fold, f.n, f.t
"""


def persistence_pairs(spark: SparkSession, data_dir: str, with_split: bool = False) -> DataFrame:
    cur = current_daily_rows_of(spark, data_dir, columns=["temp"])
    extra = []
    if with_split:
        cur = EV.with_position(cur).withColumn("split", EV.split_label(F.col("position"), F.col("n_rows")))
        extra = ["split"]
    return EV.horizon_pairs(cur, "temp", schema.HORIZONS, extra=extra)


def persistence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of 'tomorrow equals today' per station and horizon: the baseline a model must beat."""
    pairs = persistence_pairs(spark, data_dir)
    out = pairs.groupBy("station_id", "horizon").agg(*EV.metric_aggregates(F.col("prediction"), F.col("actual")))
    return out.where(F.col("n") > 0).select("station_id", F.col("horizon").cast("int"), "n", *EV.METRICS)


_PAIRS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
p AS (SELECT station_id, datetime, temp, CASE WHEN row_number() OVER ({W_SQL}) - 1 < (4 * count(*) OVER (PARTITION BY station_id)) // 5
                                           THEN 'train' ELSE 'test' END AS split,
             {", ".join(f"lead(temp, {h}) OVER ({W_SQL}) AS l{h}" for h in schema.HORIZONS)} FROM cur),
pairs AS ({" UNION ALL ".join(f"SELECT station_id, split, {h} AS horizon, temp AS prediction, l{h} AS actual FROM p" for h in schema.HORIZONS)}),
ok AS (SELECT * FROM pairs WHERE prediction IS NOT NULL AND actual IS NOT NULL)
"""

_METRICS_SQL = """count(*) AS n, avg(abs(prediction - actual)) AS mae, avg((prediction - actual) ^ 2) AS mse,
       sqrt(avg((prediction - actual) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) = 0 THEN CASE WHEN avg((prediction - actual) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((prediction - actual) ^ 2) / var_pop(actual) END AS r2"""

PERSISTENCE_METRICS_SQL = _PAIRS_SQL + f"""
SELECT station_id, CAST(horizon AS INTEGER) AS horizon, {_METRICS_SQL} FROM ok GROUP BY station_id, horizon
"""


def persistence_horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = persistence_pairs(spark, data_dir, with_split=True)
    out = pairs.groupBy("horizon", "split").agg(*EV.metric_aggregates(F.col("prediction"), F.col("actual")))
    return out.where(F.col("n") > 0).select(F.col("horizon").cast("int"), "split", "n", *EV.METRICS)


def horizon_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persistence metrics per horizon and split pooled over stations, plus the
    unweighted mean over horizons per split."""
    per_h = persistence_horizon_metrics(spark, data_dir)
    cols = ["horizon", "split", "n", *EV.METRICS]
    return per_h.select(*cols).unionByName(EV.mean_over_horizons(per_h, ["split"]).select(*cols))


HORIZON_METRICS_SQL = _PAIRS_SQL + f""",
h AS (SELECT CAST(horizon AS INTEGER) AS horizon, split, {_METRICS_SQL} FROM ok GROUP BY horizon, split)
SELECT * FROM h
UNION ALL
SELECT NULL, split, sum(n), avg(mae), avg(mse), avg(rmse), avg(r2) FROM h GROUP BY split
"""


def generalisation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train versus test persistence metrics and their absolute gap per horizon, plus means."""
    return EV.gap_table(persistence_horizon_metrics(spark, data_dir))


GENERALISATION_GAP_SQL = _PAIRS_SQL + f""",
h AS (SELECT CAST(horizon AS INTEGER) AS horizon, split, {_METRICS_SQL} FROM ok GROUP BY horizon, split),
hz AS (SELECT DISTINCT horizon FROM h),
m AS (SELECT * FROM (VALUES ('mae'), ('mse'), ('rmse'), ('r2')) t(metric)),
long AS (
  SELECT hz.horizon, m.metric,
         (SELECT CASE m.metric WHEN 'mae' THEN mae WHEN 'mse' THEN mse WHEN 'rmse' THEN rmse ELSE r2 END
          FROM h WHERE h.horizon = hz.horizon AND h.split = 'train') AS train,
         (SELECT CASE m.metric WHEN 'mae' THEN mae WHEN 'mse' THEN mse WHEN 'rmse' THEN rmse ELSE r2 END
          FROM h WHERE h.horizon = hz.horizon AND h.split = 'test') AS test
  FROM hz JOIN m ON true),
g AS (SELECT *, abs(train - test) AS gap FROM long)
SELECT * FROM g
UNION ALL
SELECT NULL, metric, avg(train), avg(test), avg(gap) FROM g GROUP BY metric
"""


def seasonal_pairs(current: DataFrame) -> DataFrame:
    """The seasonal formula's forecast from every origin day with a temperature, and what was observed."""
    w7 = Window.partitionBy("station_id").orderBy("datetime").rowsBetween(-6, Window.currentRow)
    cur = current.select("station_id", "datetime", "temp", F.avg("temp").over(w7).alias("__mean7"), (
        F.lit(1.5) * F.sin(F.lit(2 * math.pi) * F.dayofyear("datetime") / 365.25)).alias("__season"))
    pred = F.col("__mean7") + F.lit(0.2) * F.col("horizon") + F.col("__season")
    pairs = EV.horizon_pairs(cur, "temp", schema.HORIZONS, prediction=pred, extra=["__mean7", "__season"])
    return pairs.where(F.col("temp").isNotNull())


def seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal fallback formula backtested from every origin day and horizon."""
    pairs = seasonal_pairs(current_daily_rows_of(spark, data_dir, columns=["temp"]))
    out = pairs.groupBy("station_id", "horizon").agg(
        *EV.metric_aggregates(F.col("prediction"), F.col("actual")),
        F.avg(F.when(F.col("actual").isNotNull(), F.col("prediction") - F.col("actual"))).alias("bias"))
    return out.where(F.col("n") > 0).select("station_id", F.col("horizon").cast("int"), "n", "mae", "rmse", "bias", "r2")


SEASONAL_BACKTEST_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
p AS (SELECT station_id, datetime, temp,
             avg(temp) OVER ({W_SQL} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m7,
             1.5 * sin(2 * pi() * dayofyear(datetime) / 365.25) AS s,
             {", ".join(f"lead(temp, {h}) OVER ({W_SQL}) AS l{h}" for h in schema.HORIZONS)} FROM cur),
pairs AS ({" UNION ALL ".join(f"SELECT station_id, {h} AS horizon, m7 + 0.2 * {h} + s AS prediction, l{h} AS actual FROM p WHERE temp IS NOT NULL" for h in schema.HORIZONS)}),
ok AS (SELECT * FROM pairs WHERE actual IS NOT NULL AND prediction IS NOT NULL)
SELECT station_id, CAST(horizon AS INTEGER) AS horizon, count(*) AS n, avg(abs(prediction - actual)) AS mae,
       sqrt(avg((prediction - actual) ^ 2)) AS rmse, avg(prediction - actual) AS bias,
       CASE WHEN var_pop(actual) = 0 THEN CASE WHEN avg((prediction - actual) ^ 2) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - avg((prediction - actual) ^ 2) / var_pop(actual) END AS r2
FROM ok GROUP BY station_id, horizon
"""
