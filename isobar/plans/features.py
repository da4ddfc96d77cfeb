"""Feature queries over current daily rows: calendar, daylight, lags and
trailing windows, lead targets, interpolation, indicators and column pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import schema
from isobar.operators import features as FE
from isobar.operators import long_series as LS
from isobar.operators.preprocess import prune_columns
from isobar.plans.common import CURRENT_DAILY_SQL, current_daily_rows_of

W_SQL = "PARTITION BY station_id ORDER BY datetime"


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar, cyclical and season features plus the row-position trend."""
    cur = current_daily_rows_of(spark, data_dir, columns=[])
    return cur.select("station_id", "datetime", FE.trend().alias("trend"), *FE.calendar_columns(F.col("datetime")))


CALENDAR_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime,
       CAST(row_number() OVER ({W_SQL}) - 1 AS INTEGER) AS trend,
       CAST(dayofyear(datetime) AS INTEGER) AS dayofyear, CAST(month(datetime) AS INTEGER) AS month,
       CAST(isodow(datetime) - 1 AS INTEGER) AS weekday, CAST(isodow(datetime) >= 6 AS INTEGER) AS is_weekend,
       CAST(quarter(datetime) AS INTEGER) AS quarter,
       sin(2 * pi() * dayofyear(datetime) / 365.25) AS sin_day, cos(2 * pi() * dayofyear(datetime) / 365.25) AS cos_day,
       sin(2 * pi() * (month(datetime) - 1) / 12) AS sin_month, cos(2 * pi() * (month(datetime) - 1) / 12) AS cos_month,
       CAST(month(datetime) IN (12, 1, 2, 3) AS INTEGER) AS season_dry,
       CAST(month(datetime) IN (4, 5) AS INTEGER) AS season_transition1,
       CAST(month(datetime) IN (6, 7, 8, 9, 10) AS INTEGER) AS season_wet,
       CAST(month(datetime) = 11 AS INTEGER) AS season_transition2
FROM cur
"""


def daylight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of daylight per current daily row from sunrise and sunset."""
    cur = current_daily_rows_of(spark, data_dir, columns=["sunrise", "sunset"])
    return cur.select("station_id", "datetime",
                      FE.daylight_hours(F.col("sunrise"), F.col("sunset")).alias("daylighthour"))


DAYLIGHT_HOURS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, (epoch_us(sunset) - epoch_us(sunrise)) / 3.6e9 AS daylighthour FROM cur
"""


def temp_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags, differences and trailing-window statistics of daily mean temperature."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp"])
    return cur.select("station_id", "datetime",
                      *FE.lag_diff_roll(F.col("temp"), "temp_", schema.TEMP_LAGS, schema.TEMP_WINDOWS))


def _window_sql(value: str, prefix: str, lags, windows, interleave=True) -> str:
    lag_cols = [f"lag({value}, {k}) OVER ({W_SQL}) AS {prefix}lag_{k}" for k in lags]
    diff_cols = [f"{value} - lag({value}, {k}) OVER ({W_SQL}) AS {prefix}d{k}" for k in lags]
    parts = [x for pair in zip(lag_cols, diff_cols) for x in pair] if interleave else lag_cols + diff_cols
    for n in windows:
        frame = f"({W_SQL} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        parts += [f"avg({value}) OVER {frame} AS {prefix}rolling_mean_{n}",
                  f"stddev_samp({value}) OVER {frame} AS {prefix}rolling_std_{n}"]
    return ", ".join(parts)


TEMP_WINDOW_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, {_window_sql("temp", "temp_", schema.TEMP_LAGS, schema.TEMP_WINDOWS)} FROM cur
"""


def covariate_frame(cur: DataFrame) -> DataFrame:
    """Current rows with the 19 covariates under their feature names."""
    cols = []
    for c in schema.COVARIATES:
        if c == "sealevelpressure":
            cols.append(F.col("pressure").alias(c))
        elif c == "daylighthour":
            cols.append(FE.daylight_hours(F.col("sunrise"), F.col("sunset")).alias(c))
        else:
            cols.append(F.col(c))
    return cur.select("station_id", "datetime", *cols)


def covariate_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, difference and trailing-window features of the 19 covariates, one row
    per current row and covariate.

    Current rows are shuffled once by station (wide rows), then unpivoted
    inside each task to (station, date, covariate, value); the window over
    (station, covariate) is satisfied by that station partitioning, so no
    second exchange is planned, and it evaluates 12 window expressions instead
    of 228.
    """
    cur = covariate_frame(current_daily_rows_of(spark, data_dir, columns=[
        c for c in schema.COVARIATES if c not in ("sealevelpressure", "daylighthour")] + ["pressure", "sunrise", "sunset"]))
    long = cur.repartition("station_id").select("station_id", "datetime", F.inline(F.array(*[
        F.struct(F.lit(c).alias("covariate"), F.col(c).cast("double").alias("value")) for c in schema.COVARIATES])))
    w = Window.partitionBy("station_id", "covariate").orderBy("datetime")
    lags = [F.lag("value", k).over(w).alias(f"lag_{k}") for k in schema.COVARIATE_LAGS]
    rolls = []
    for n in schema.COVARIATE_WINDOWS:
        frame = w.rowsBetween(-n, -1)
        rolls += [F.avg("value").over(frame).alias(f"rolling_mean_{n}"),
                  F.stddev_samp("value").over(frame).alias(f"rolling_std_{n}")]
    windowed = long.select("station_id", "datetime", "covariate", "value", *lags, *rolls)
    return windowed.select(
        "station_id", "datetime", "covariate", *[f"lag_{k}" for k in schema.COVARIATE_LAGS],
        *[(F.col("value") - F.col(f"lag_{k}")).alias(f"d{k}") for k in schema.COVARIATE_LAGS],
        *[c for n in schema.COVARIATE_WINDOWS for c in (f"rolling_mean_{n}", f"rolling_std_{n}")])


def _covariate_source(c: str) -> str:
    if c == "sealevelpressure":
        return "pressure"
    if c == "daylighthour":
        return "(epoch_us(sunset) - epoch_us(sunrise)) / 3.6e9"
    return c


COVARIATE_WINDOW_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
cov AS (SELECT station_id, datetime, {", ".join(f"{_covariate_source(c)} AS {c}" for c in schema.COVARIATES)} FROM cur)
""" + "\nUNION ALL\n".join(
    f"SELECT station_id, datetime, '{c}' AS covariate, "
    f"{_window_sql(c, '', schema.COVARIATE_LAGS, schema.COVARIATE_WINDOWS, interleave=False)} FROM cov"
    for c in schema.COVARIATES)


def lead_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperature one to five rows ahead per station."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp"])
    return cur.select("station_id", "datetime", "temp", *FE.lead_targets(F.col("temp"), schema.HORIZONS))


LEAD_TARGETS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, temp, {", ".join(f"lead(temp, {h}) OVER ({W_SQL}) AS temp_lead_{h}" for h in schema.HORIZONS)}
FROM cur
"""

INTERPOLATED = [c for c in schema.DAILY_MEASURES if c != "temp"]


def interpolate_gaps(spark: SparkSession, data_dir: str, bucket_days: int | None = None) -> DataFrame:
    """Linear interpolation of missing daily measures over row position; temp unfilled.

    ``bucket_days`` splits series that are too long for one task; the result is the same."""
    cur = current_daily_rows_of(spark, data_dir, columns=schema.DAILY_MEASURES)
    filled = (LS.interpolate(cur, INTERPOLATED, bucket_days, passthrough=["temp"]) if bucket_days
              else FE.interpolate(cur, INTERPOLATED, passthrough=["temp"]))
    return filled.select("station_id", "datetime", *schema.DAILY_MEASURES)


def _interp_sql(c: str) -> str:
    fwd = f"({W_SQL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    bwd = f"({W_SQL} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    pv = f"last_value({c} IGNORE NULLS) OVER {fwd}"
    pp = f"last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER {fwd}"
    nv = f"first_value({c} IGNORE NULLS) OVER {bwd}"
    np_ = f"first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER {bwd}"
    return (f"CASE WHEN {c} IS NOT NULL THEN {c} "
            f"WHEN {pv} IS NOT NULL AND {nv} IS NOT NULL THEN {pv} + ({nv} - {pv}) * (pos - {pp}) / ({np_} - {pp}) "
            f"ELSE coalesce({pv}, {nv}) END AS {c}")


INTERPOLATE_GAPS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
p AS (SELECT *, row_number() OVER ({W_SQL}) - 1 AS pos FROM cur)
SELECT station_id, datetime, {", ".join("temp" if c == "temp" else _interp_sql(c) for c in schema.DAILY_MEASURES)}
FROM p
"""


def fill_gaps_from_past(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures with gaps filled from earlier rows only; the forecast target stays as it is."""
    cur = current_daily_rows_of(spark, data_dir, columns=schema.DAILY_MEASURES)
    filled = FE.fill_from_past(cur, [c for c in schema.DAILY_MEASURES if c != "temp"], passthrough=["temp"])
    return filled.select("station_id", "datetime", *schema.DAILY_MEASURES)


_PAST_SQL = ", ".join("temp" if c == "temp" else f"last_value({c} IGNORE NULLS) OVER ({W_SQL} ROWS UNBOUNDED PRECEDING) AS {c}"
                      for c in schema.DAILY_MEASURES)
FILL_GAPS_FROM_PAST_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, {_PAST_SQL} FROM cur
"""


def condition_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vocabulary of the conditions and icon categories of current rows."""
    cur = current_daily_rows_of(spark, data_dir, columns=["conditions", "icon"])
    return FE.indicator_vocabulary(cur, ["conditions", "icon"])


CONDITION_INDICATORS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
pairs AS (SELECT 'conditions' AS "column", conditions AS category FROM cur UNION ALL SELECT 'icon', icon FROM cur),
c AS (SELECT "column", category, count(*) AS n_rows FROM pairs WHERE category IS NOT NULL GROUP BY ALL),
n AS (SELECT *, "column" || '_' || regexp_replace(lower(category), '[ ,.\\-]', '_', 'g') AS indicator FROM c)
SELECT "column", category, indicator, n_rows, count(*) OVER (PARTITION BY "column", indicator) > 1 AS collides,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY category) - 1 AS INTEGER) AS position
FROM n
"""

# Columns a model may take from the daily table, in stored order: everything
# but keys, the target, sun times, load time and the descriptive columns.
PRUNING_CANDIDATES = [c for c in schema.DAILY_COLUMNS if c not in (
    "station_id", "datetime", "temp", "sunrise", "sunset", "loaded_at", *schema.DESCRIPTIVE_COLUMNS)]
TEXT_CANDIDATES = ["preciptype", "conditions", "icon"]


def training_rows(cur: DataFrame, key: str = "station_id", ts: str = "datetime", share_num: int = 4,
                  share_den: int = 5) -> DataFrame:
    """Each series' first floor(share * n) rows in time order."""
    w = Window.partitionBy(key).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    staged = cur.withColumn("__pos", F.row_number().over(w) - 1).withColumn("__n", n)
    return staged.where(F.col("__pos") < F.floor(F.col("__n") * share_num / share_den)).drop("__pos", "__n")


def column_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, which daily columns a model may use, learned on training rows."""
    cur = current_daily_rows_of(spark, data_dir, columns=PRUNING_CANDIDATES)
    return prune_columns(training_rows(cur), PRUNING_CANDIDATES).drop("position")


def _prune_stats_sql(i: int, c: str) -> str:
    if c in TEXT_CANDIDATES:
        body = (f"false AS numeric, count({c}) > 0 AND min({c}) = max({c}) AS constant_text, "
                f"false AS zero_var, CAST(NULL AS DOUBLE) AS rvar")
    else:
        body = (f"true AS numeric, false AS constant_text, "
                f"min(coalesce({c}, 0)) = max(coalesce({c}, 0)) AS zero_var, round_even(var_samp({c}), 6) AS rvar")
    return (f"SELECT station_id, {i} AS position, '{c}' AS \"column\", {body}, "
            f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) > 50 AS sparse FROM tr GROUP BY station_id")


COLUMN_PRUNING_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}),
r AS (SELECT *, row_number() OVER ({W_SQL}) - 1 AS pos, count(*) OVER (PARTITION BY station_id) AS n FROM cur),
tr AS (SELECT * FROM r WHERE pos < (4 * n) // 5),
stats AS ({" UNION ALL ".join(_prune_stats_sql(i, c) for i, c in enumerate(PRUNING_CANDIDATES))}),
s1 AS (SELECT *, CASE WHEN constant_text THEN 'constant_text' WHEN sparse THEN 'sparse'
                      WHEN numeric AND zero_var THEN 'low_variance' END AS r FROM stats),
s2 AS (SELECT *, r IS NULL AND numeric AND rvar IS NOT NULL AS surv FROM s1),
s3 AS (SELECT *, CASE WHEN surv THEN min(position) OVER (PARTITION BY station_id, rvar, surv) END AS first_pos FROM s2),
s4 AS (SELECT *, CASE WHEN r IS NOT NULL THEN r WHEN surv AND first_pos < position THEN 'duplicate_variance' END AS reason FROM s3)
SELECT station_id, "column", reason IS NULL AS kept, reason FROM s4
"""
