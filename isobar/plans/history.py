"""History queries: daily listings, rollups, summaries, heatwaves, profiles.

Each query takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame over
the stored tables in ``data_dir``.  The SQL constants state the same results
for DuckDB over the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isobar import schema
from isobar.functions.rounding import round_even
from isobar.operators import history as H
from isobar.operators import long_series as LS
from isobar.operators import sketches as SK
from isobar.operators.current import current_daily, latest_per_key
from isobar.plans.common import CURRENT_DAILY_SQL, continued_root, current_daily_rows_of
from isobar.sources import tables
from isobar.sources.snapshots import DeltaLog
from isobar.sources.tables import table_path

HISTORY_COLUMNS = ["temp", "tempmin", "tempmax", "cloudcover", "solarradiation", "humidity", "windspeed"]
ROLLUP_MEANS = ["temp", "cloudcover", "solarradiation", "humidity", "windspeed"]
REGRESSION_MEASURES = ["temp", "humidity", "cloudcover", "solarradiation", "windspeed"]
PROFILE_STATS = ["temp", "tempmax", "tempmin"]


def history_daily(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Each station's current daily rows in an optional inclusive date range,
    main measures rounded to one decimal (halves to even)."""
    cur = current_daily_rows_of(spark, data_dir, start, end, HISTORY_COLUMNS)
    return cur.select("station_id", "datetime", *[round_even(F.col(c), 1).alias(c) for c in HISTORY_COLUMNS])


HISTORY_DAILY_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, {", ".join(f"round_even({c}, 1) AS {c}" for c in HISTORY_COLUMNS)}
FROM cur
"""


def history_rollup(spark: SparkSession, data_dir: str, grain: str = "month", start=None, end=None) -> DataFrame:
    """Monthly or yearly rollup per station: first date, row count, extreme
    temperatures and mean measures, unrounded."""
    if grain not in H.GRAINS:
        raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
    cur = current_daily_rows_of(spark, data_dir, start, end, ["tempmin", "tempmax", *ROLLUP_MEANS])
    return H.rollup(cur, grain, mean_cols=ROLLUP_MEANS)


HISTORY_ROLLUP_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, strftime(datetime, '%Y-%m') AS label, min(datetime) AS first_date, count(*) AS n_days,
       min(tempmin) AS tempmin_min, max(tempmax) AS tempmax_max,
       {", ".join(f"avg({c}) AS {c}_mean" for c in ROLLUP_MEANS)}
FROM cur GROUP BY station_id, label
"""

# Heatwave runs over a relation ``cur`` of current rows, for the statements below.
HEATWAVE_SPANS_CTE = """
runs AS (
  SELECT station_id, datetime, tempmax, coalesce(tempmax > 35, false) AS hot,
         sum(CASE WHEN coalesce(tempmax > 35, false) THEN 0 ELSE 1 END)
           OVER (PARTITION BY station_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM cur),
spans AS (
  SELECT station_id, min(datetime) AS start_date, max(datetime) AS end_date, count(*) AS n_rows, max(tempmax) AS peak
  FROM runs WHERE hot GROUP BY station_id, run HAVING count(*) >= 5)
"""


def history_stats(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per-station summary over a date range, heatwaves counted inside the range."""
    cur = current_daily_rows_of(spark, data_dir, start, end, ["temp", "tempmax", "tempmin"])
    return H.summary_with_runs(cur)


HISTORY_STATS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}), {HEATWAVE_SPANS_CTE}
SELECT c.station_id, count(*) AS n_rows, avg(temp) AS temp_mean, max(tempmax) AS tempmax_max, min(tempmin) AS tempmin_min,
       coalesce((SELECT count(*) FROM spans s WHERE s.station_id = c.station_id), 0) AS heatwaves
FROM cur c GROUP BY c.station_id
"""


def time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last stored date and the number of distinct dates per station.

    Works on the log as stored: copies and versions do not change min, max or
    the distinct count, so no deduplication pass is needed.
    """
    daily = tables.daily_obs(spark, data_dir).select("station_id", "datetime")
    return daily.groupBy("station_id").agg(
        F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date"),
        F.countDistinct("datetime").alias("n_dates"))


TIME_BOUNDS_SQL = """
SELECT station_id, min(datetime) AS first_date, max(datetime) AS last_date, count(DISTINCT datetime) AS n_dates
FROM daily_obs GROUP BY station_id
"""


def heatwave_spans(spark: SparkSession, data_dir: str, threshold: float = 35.0, min_rows: int = 5,
                   bucket_days: int | None = None) -> DataFrame:
    """Every maximal run of at least ``min_rows`` consecutive daily rows with
    tempmax above ``threshold``, per station.

    ``bucket_days`` splits series that are too long for one task; the result is the same."""
    cur = current_daily_rows_of(spark, data_dir, columns=["tempmax"])
    if bucket_days:
        return LS.run_spans(cur, bucket_days, "tempmax", threshold, min_rows)
    return H.run_spans(cur, "tempmax", threshold, min_rows)


HEATWAVE_SPANS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}), {HEATWAVE_SPANS_CTE}
SELECT station_id, start_date, end_date, n_rows, peak FROM spans
"""


def heatwave_count(spark: SparkSession, data_dir: str, threshold: float = 35.0, min_rows: int = 5) -> DataFrame:
    """Number of heatwaves per station over the whole history, zero included."""
    cur = current_daily_rows_of(spark, data_dir, columns=["tempmax"])
    return H.run_counts(cur, "tempmax", threshold, min_rows)


HEATWAVE_COUNT_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}), {HEATWAVE_SPANS_CTE}
SELECT c.station_id, coalesce(count(s.station_id), 0) AS heatwaves
FROM (SELECT DISTINCT station_id FROM cur) c LEFT JOIN spans s ON s.station_id = c.station_id
GROUP BY c.station_id
"""


def pairwise_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line for each ordered pair of five daily measures per station."""
    cur = current_daily_rows_of(spark, data_dir, columns=REGRESSION_MEASURES)
    return H.pairwise_regression(cur, REGRESSION_MEASURES)


def _case(alias: str, columns: list[str]) -> str:
    return "CASE " + alias + " " + " ".join(f"WHEN '{c}' THEN {c}" for c in columns) + " END"


PAIRWISE_REGRESSION_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in REGRESSION_MEASURES)}) t(m)),
pairs AS (SELECT a.m AS x, b.m AS y FROM names a JOIN names b ON a.m <> b.m),
long AS (SELECT station_id, p.x, p.y, {_case("p.x", REGRESSION_MEASURES)} AS xv, {_case("p.y", REGRESSION_MEASURES)} AS yv
         FROM cur JOIN pairs p ON true)
SELECT station_id, x, y, regr_count(yv, xv) AS n, regr_slope(yv, xv) AS slope, regr_intercept(yv, xv) AS intercept
FROM long GROUP BY station_id, x, y
"""


def trailing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the last 7 temperatures, 14-row spread and humidity, 60-row humidity."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp", "humidity"])
    return H.trailing_stats(cur)


TRAILING_STATS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) AS rn FROM cur)
SELECT station_id, max(datetime) AS last_date,
       avg(temp) FILTER (WHERE rn <= 7) AS temp_mean_7, stddev_samp(temp) FILTER (WHERE rn <= 14) AS temp_std_14,
       avg(humidity) FILTER (WHERE rn <= 14) AS humidity_mean_14, avg(humidity) FILTER (WHERE rn <= 60) AS humidity_mean_60
FROM r GROUP BY station_id
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per station and measure."""
    cur = current_daily_rows_of(spark, data_dir, columns=schema.DAILY_MEASURES)
    return H.describe(cur, schema.DAILY_MEASURES, exact=True)


def approx_describe_columns(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As describe_columns with sketch-based quartiles (rank error 1/accuracy)."""
    cur = current_daily_rows_of(spark, data_dir, columns=schema.DAILY_MEASURES)
    return H.describe(cur, schema.DAILY_MEASURES, exact=False, accuracy=accuracy)


DESCRIBE_COLUMNS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
sel AS (SELECT station_id, {", ".join(schema.DAILY_MEASURES)} FROM cur),
long AS (SELECT * FROM sel UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(schema.DAILY_MEASURES)})))
SELECT station_id, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM long GROUP BY station_id, "column"
"""


def distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, date span, missing share per column and temperature statistics per station."""
    cur = current_daily(tables.daily_obs(spark, data_dir))
    return H.distribution_profile(cur, schema.DAILY_COLUMNS, stat_cols=PROFILE_STATS)


_MISSING_ENTRIES = ", ".join(
    f"{{'k': '{c}', 'v': 100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*)}}" for c in schema.DAILY_COLUMNS)

DISTRIBUTION_PROFILE_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, count(*) AS n_rows, min(datetime) AS first_date, max(datetime) AS last_date,
       CAST(max(datetime) - min(datetime) AS INTEGER) AS span_days,
       map_from_entries(list_filter([{_MISSING_ENTRIES}], lambda e: e.v > 0)) AS missing_pct,
       {", ".join(f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, min({c}) AS {c}_min, max({c}) AS {c}_max" for c in PROFILE_STATS)}
FROM cur GROUP BY station_id
"""


def month_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and calendar month, min, exact quartiles, mean and max of temp;
    a month without rows falls back to the whole history."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp"])
    return H.month_climatology(cur, "temp", exact=True)


def approx_month_climatology(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """As month_climatology with sketch-based quartiles for very long histories."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp"])
    return H.month_climatology(cur, "temp", exact=False, accuracy=accuracy)


MONTH_CLIMATOLOGY_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
months AS (SELECT unnest(range(1, 13)) AS month),
st AS (SELECT station_id, count(temp) AS n, min(temp) AS mn, quantile_cont(temp, 0.25) AS p25, avg(temp) AS mean,
              quantile_cont(temp, 0.75) AS p75, max(temp) AS mx FROM cur GROUP BY station_id),
mo AS (SELECT station_id, month(datetime) AS month, count(temp) AS n, min(temp) AS mn, quantile_cont(temp, 0.25) AS p25,
              avg(temp) AS mean, quantile_cont(temp, 0.75) AS p75, max(temp) AS mx FROM cur GROUP BY station_id, month(datetime))
SELECT st.station_id, CAST(months.month AS INTEGER) AS month, mo.station_id IS NULL AS fallback,
       CASE WHEN mo.station_id IS NULL THEN st.n ELSE mo.n END AS n,
       CASE WHEN mo.station_id IS NULL THEN st.mn ELSE mo.mn END AS min,
       CASE WHEN mo.station_id IS NULL THEN st.p25 ELSE mo.p25 END AS p25,
       CASE WHEN mo.station_id IS NULL THEN st.mean ELSE mo.mean END AS mean,
       CASE WHEN mo.station_id IS NULL THEN st.p75 ELSE mo.p75 END AS p75,
       CASE WHEN mo.station_id IS NULL THEN st.mx ELSE mo.mx END AS max
FROM st JOIN months ON true LEFT JOIN mo ON mo.station_id = st.station_id AND mo.month = months.month
"""


def measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of every daily measure per station and month of the year, from stored sketches.

    Only months with newly loaded rows are read again.
    """
    path = table_path(data_dir, "daily_obs")
    root = continued_root(spark, "measure_quantiles", path)
    log = DeltaLog(spark, root, StructType.fromDDL(SK.SKETCHES), SK.newest_sketches)
    SK.refresh_sketches(tables.daily_obs(spark, data_dir), log, schema.DAILY_MEASURES)
    log.compact(20)
    return SK.merged_quantiles(log.read(), (0.25, 0.5, 0.75))


def latest_observation_of(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    """Last hourly row per station if any, else the last current daily row.

    Both candidates are top-1 per station, planned as WindowGroupLimit with a
    partial limit before the exchange, so the hot station's many fetches do
    not travel through the shuffle.
    """
    cols = ["temp", "feelslike", "humidity", "windspeed", "conditions"]
    h = latest_per_key(hourly.where(F.col("datetime").isNotNull()), ["station_id"],
                       [F.col("datetime").desc(), F.col("fetched_at").desc(), F.col("batch_id").desc()])
    h = h.select("station_id", F.lit("hourly").alias("origin"), F.col("datetime").alias("observed_at"),
                 F.lit(0).alias("__prio"), *cols)
    d = latest_per_key(current_daily(daily), ["station_id"], [F.col("datetime").desc()])
    d = d.select("station_id", F.lit("daily").alias("origin"),
                 F.col("datetime").cast("timestamp_ntz").alias("observed_at"), F.lit(1).alias("__prio"), *cols)
    both = h.unionByName(d)
    return latest_per_key(both, ["station_id"], [F.col("__prio").asc()]).drop("__prio")


def latest_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest known conditions per station: last hourly row, else last daily row."""
    cols = ["temp", "feelslike", "humidity", "windspeed", "conditions"]
    hourly = tables.hourly_obs(spark, data_dir).select("station_id", "datetime", "fetched_at", "batch_id", *cols)
    daily = tables.daily_obs(spark, data_dir).select("station_id", "datetime", "loaded_at", *cols)
    return latest_observation_of(hourly, daily)


LATEST_OBSERVATION_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
h AS (SELECT * FROM hourly_obs WHERE datetime IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC, fetched_at DESC, batch_id DESC) = 1),
d AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY datetime DESC) = 1)
SELECT station_id, 'hourly' AS origin, CAST(datetime AS TIMESTAMP) AS observed_at, temp, feelslike, humidity, windspeed, conditions FROM h
UNION ALL
SELECT station_id, 'daily', CAST(datetime AS TIMESTAMP), temp, feelslike, humidity, windspeed, conditions FROM d
WHERE station_id NOT IN (SELECT station_id FROM h)
"""


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest successful run per station (null station = pooled model) with its
    test metrics averaged over horizons."""
    runs = tables.model_runs(spark, data_dir).where(F.col("status") == "success")
    latest = runs.groupBy("station_id").agg(F.max(F.struct("trained_at", "run_id")).alias("b")).select(
        "station_id", F.col("b.run_id").alias("run_id"), F.col("b.trained_at").alias("trained_at"))
    test = runs.where(F.col("split") == "test").select(
        F.col("run_id").alias("t_run"), F.col("station_id").alias("t_station"), "horizon", "mae", "rmse", "r2")
    joined = latest.join(test, (F.col("run_id") == F.col("t_run")) & F.col("station_id").eqNullSafe(F.col("t_station")), "left")
    return joined.groupBy("station_id", "run_id", "trained_at").agg(
        F.countDistinct("horizon").alias("n_horizons"), F.avg("mae").alias("test_mae"),
        F.avg("rmse").alias("test_rmse"), F.avg("r2").alias("test_r2"))


LATEST_METRICS_SQL = """
WITH s AS (SELECT * FROM model_runs WHERE status = 'success'),
best AS (SELECT station_id, run_id, trained_at FROM s
         QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY trained_at DESC, run_id DESC) = 1)
SELECT b.station_id, b.run_id, b.trained_at, count(DISTINCT t.horizon) AS n_horizons,
       avg(t.mae) AS test_mae, avg(t.rmse) AS test_rmse, avg(t.r2) AS test_r2
FROM best b LEFT JOIN (SELECT * FROM s WHERE split = 'test') t
  ON t.run_id = b.run_id AND t.station_id IS NOT DISTINCT FROM b.station_id
GROUP BY b.station_id, b.run_id, b.trained_at
"""
