"""Hourly queries: current station-hours, daily rollups, day-level features,
reconciliation with the daily table, and per-hour display fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import schema
from isobar.functions import indices as I
from isobar.operators import hourly as HO
from isobar.plans.common import CURRENT_DAILY_SQL, CURRENT_HOURLY_SQL, current_daily_rows_of, current_hourly_rows_of
from isobar.sources import tables

UPSERT_HOURLY_COLUMNS = ["temp", "feelslike", "dew", "humidity", "precip", "precipprob", "windgust", "windspeed",
                         "winddir", "pressure", "cloudcover", "visibility", "solarradiation", "uvindex",
                         "conditions", "icon", "source", "fetched_at", "batch_id"]
ROLLUP_INPUTS = ["temp", "humidity", "windspeed", "precip", "pressure", "cloudcover", "feelslike", "dew", "precipprob"]


def upsert_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every station-hour: latest fetch wins, ties to the larger batch."""
    cur = current_hourly_rows_of(spark, data_dir, UPSERT_HOURLY_COLUMNS)
    return cur.select("station_id", "datetime", *UPSERT_HOURLY_COLUMNS)


UPSERT_HOURLY_SQL = f"""
WITH cur AS ({CURRENT_HOURLY_SQL})
SELECT station_id, datetime, {", ".join(UPSERT_HOURLY_COLUMNS)} FROM cur
"""


def hourly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    log = tables.hourly_obs(spark, data_dir).select("station_id", "datetime", "fetched_at", "batch_id", *ROLLUP_INPUTS)
    return HO.current_days(log)


def hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics of current hourly rows per station and local date."""
    return hourly_days(spark, data_dir)


HOURLY_DAYS_SQL = f"""
SELECT station_id, CAST(datetime AS DATE) AS date, count(*) AS n_hours,
       avg(temp) AS temp_mean, min(temp) AS temp_min, max(temp) AS temp_max, stddev_samp(temp) AS temp_std,
       avg(humidity) AS humidity_mean, stddev_samp(humidity) AS humidity_std,
       avg(windspeed) AS windspeed_mean, max(windspeed) AS windspeed_max, coalesce(sum(precip), 0) AS precip_sum,
       avg(pressure) AS pressure_mean, avg(cloudcover) AS cloudcover_mean, avg(feelslike) AS feelslike_mean,
       avg(dew) AS dew_mean, avg(precipprob) AS precipprob_mean
FROM ({CURRENT_HOURLY_SQL}) GROUP BY station_id, CAST(datetime AS DATE)
"""

HOURLY_TO_DAILY_SQL = HOURLY_DAYS_SQL


def apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diurnal range, its lag and an apparent temperature from the previous day's means."""
    return HO.diurnal_features(hourly_days(spark, data_dir))


APPARENT_TEMPERATURE_SQL = f"""
WITH hd AS ({HOURLY_DAYS_SQL})
SELECT station_id, date, temp_max - temp_min AS temp_range,
       lag(temp_max - temp_min) OVER (PARTITION BY station_id ORDER BY date) AS temp_range_lag_1,
       lag(temp_mean) OVER (PARTITION BY station_id ORDER BY date)
         + 0.5 * (lag(humidity_mean) OVER (PARTITION BY station_id ORDER BY date) / 100 - 0.1)
         * (lag(temp_mean) OVER (PARTITION BY station_id ORDER BY date) - 14) AS apparent_temp
FROM hd
"""


def hourly_horizon_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's hourly rollup paired with the stored daily temp 1..5 calendar days later."""
    days = hourly_days(spark, data_dir)
    targets = current_daily_rows_of(spark, data_dir, columns=["temp"])
    return HO.calendar_horizon_pairs(days, targets, schema.HORIZONS)


HOURLY_HORIZON_TARGETS_SQL = f"""
WITH hd AS ({HOURLY_DAYS_SQL}), cur AS ({CURRENT_DAILY_SQL}), hz AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS horizon)
SELECT hd.station_id, hd.date, hz.horizon, cur.datetime AS target_date, hd.temp_mean, cur.temp AS target
FROM hd JOIN hz ON true JOIN cur ON cur.station_id = hd.station_id AND cur.datetime = hd.date + hz.horizon
"""


def hourly_daily_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored daily mean temperature against the mean of current hourly readings."""
    days = hourly_days(spark, data_dir).select("station_id", "date", "temp_mean", "n_hours")
    daily = current_daily_rows_of(spark, data_dir, columns=["temp"]).select(
        "station_id", F.col("datetime").alias("date"), F.col("temp").alias("daily_temp"))
    return daily.join(days, ["station_id", "date"]).select(
        "station_id", "date", "daily_temp", F.col("temp_mean").alias("hourly_temp_mean"), "n_hours",
        (F.col("temp_mean") - F.col("daily_temp")).alias("diff"))


HOURLY_DAILY_RECONCILE_SQL = f"""
WITH hd AS ({HOURLY_DAYS_SQL}), cur AS ({CURRENT_DAILY_SQL})
SELECT cur.station_id, cur.datetime AS date, cur.temp AS daily_temp, hd.temp_mean AS hourly_temp_mean, hd.n_hours,
       hd.temp_mean - cur.temp AS diff
FROM cur JOIN hd ON hd.station_id = cur.station_id AND hd.date = cur.datetime
"""


def compass_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-point compass names for the wind direction of current hourly rows."""
    cur = current_hourly_rows_of(spark, data_dir, ["winddir"]).where(F.col("winddir").isNotNull())
    sector = I.compass_sector(F.col("winddir"))
    return cur.select("station_id", "datetime", "winddir", sector.alias("sector"),
                      I.compass_short(sector).alias("short"), I.compass_long(sector).alias("long"))


def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


COMPASS_DIRECTION_SQL = f"""
WITH cur AS ({CURRENT_HOURLY_SQL}),
s AS (SELECT station_id, datetime, winddir,
             CAST(((CAST(floor(winddir / 22.5 + 0.5) AS BIGINT) % 16) + 16) % 16 AS INTEGER) AS sector
      FROM cur WHERE winddir IS NOT NULL)
SELECT station_id, datetime, winddir, sector, {_sql_list(I.COMPASS_SHORT)}[sector + 1] AS short,
       {_sql_list(I.COMPASS_LONG)}[sector + 1] AS long
FROM s
"""


def sky_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm, rain, cloud or clear, crossed with day or night, per current hourly row."""
    cur = current_hourly_rows_of(spark, data_dir, ["icon", "conditions"])
    night = I.is_night(F.col("datetime"))
    kind = I.sky_kind(F.col("icon"), F.col("conditions"))
    return cur.select("station_id", "datetime", night.alias("night"),
                      F.concat(F.when(night, F.lit("night-")).otherwise(F.lit("day-")), kind).alias("state"))


SKY_STATE_SQL = f"""
WITH cur AS ({CURRENT_HOURLY_SQL}),
d AS (SELECT station_id, datetime, lower(coalesce(icon, '') || ' ' || coalesce(conditions, '')) AS d,
             hour(datetime) >= 19 OR hour(datetime) < 6 AS night FROM cur)
SELECT station_id, datetime, night,
       CASE WHEN night THEN 'night-' ELSE 'day-' END ||
       CASE WHEN d LIKE '%storm%' OR d LIKE '%thunder%' THEN 'storm'
            WHEN d LIKE '%rain%' OR d LIKE '%drizzle%' OR d LIKE '%shower%' THEN 'rain'
            WHEN d LIKE '%cloud%' OR d LIKE '%overcast%' OR d LIKE '%fog%' THEN 'cloud'
            WHEN d LIKE '%sun%' OR d LIKE '%clear%' OR d LIKE '%fair%' THEN 'clear'
            ELSE 'cloud' END AS state
FROM d
"""

DEFAULT_AGE_AS_OF = "2027-01-10T00:00:00Z"


def observation_age(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AGE_AS_OF) -> DataFrame:
    """How long ago each station's latest hourly data was fetched."""
    last = tables.hourly_obs(spark, data_dir).groupBy("station_id").agg(F.max("fetched_at").alias("last_fetch"))
    minutes = I.age_minutes(F.lit(as_of).cast("timestamp"), F.col("last_fetch"))
    return last.select("station_id", "last_fetch", minutes.alias("minutes"), I.age_label(minutes).alias("label"))


OBSERVATION_AGE_SQL = """
WITH l AS (SELECT station_id, max(fetched_at) AS last_fetch FROM hourly_obs GROUP BY station_id),
m AS (SELECT *, CAST(floor((epoch_ms(TIMESTAMPTZ '2027-01-10 00:00:00+00') - epoch_ms(last_fetch)) / 60000.0 + 0.5) AS BIGINT) AS minutes FROM l),
h AS (SELECT *, CAST(floor(minutes / 60.0 + 0.5) AS BIGINT) AS hours FROM m),
d AS (SELECT *, CAST(floor(hours / 24.0 + 0.5) AS BIGINT) AS days FROM h)
SELECT station_id, last_fetch, minutes,
       CASE WHEN minutes <= 1 THEN 'just now'
            WHEN minutes < 60 THEN minutes || ' minutes ago'
            WHEN hours < 24 THEN hours || CASE WHEN hours = 1 THEN ' hour ago' ELSE ' hours ago' END
            ELSE days || CASE WHEN days = 1 THEN ' day ago' ELSE ' days ago' END END AS label
FROM d
"""


def hourly_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-level features of current hourly rows per station, paired with the
    stored daily temperature 1..5 calendar days later.

    One row per station, feature date and horizon that has a target day.
    Temperature lags a horizon does not use are null: [1, 24] rows for one day
    ahead, else [1, h, 7].  The features are computed once and shared by the
    five horizons.
    """
    feats = HO.day_features(hourly_days(spark, data_dir))
    rollup = [c for c in HO.DAILY_ROLLUP_COLUMNS if c != "n_hours"]
    lag_cols = [f"temp_lag_{k}" for k in HO.HOURLY_TEMP_LAGS]
    targets = current_daily_rows_of(spark, data_dir, columns=["temp"])
    pairs = HO.calendar_horizon_pairs(feats, targets, schema.HORIZONS, keep=rollup + HO.DAY_FEATURES + lag_cols)
    masked = [F.when(F.col("horizon").isin(*[h for h in schema.HORIZONS if k in HO.temp_lags_for(h)]),
                     F.col(f"temp_lag_{k}")).alias(f"temp_lag_{k}") for k in HO.HOURLY_TEMP_LAGS]
    return pairs.select("station_id", "date", "horizon", "target_date", *rollup, *HO.DAY_FEATURES, *masked, "target")


def _hourly_lag_mask_sql(k: int) -> str:
    hs = [h for h in schema.HORIZONS if k in HO.temp_lags_for(h)]
    cond = f"hz.horizon IN ({', '.join(map(str, hs))})" if hs else "false"
    return f"CASE WHEN {cond} THEN f.temp_lag_{k} END AS temp_lag_{k}"


_HW = "PARTITION BY station_id ORDER BY date"

HOURLY_FEATURE_MATRIX_SQL = f"""
WITH hd AS ({HOURLY_DAYS_SQL}), cur AS ({CURRENT_DAILY_SQL}),
f AS (SELECT hd.*, month(date) AS month, dayofyear(date) AS dayofyear,
             sin(2 * pi() * dayofyear(date) / 365) AS sin_day, cos(2 * pi() * dayofyear(date) / 365) AS cos_day,
             sin(2 * pi() * (month(date) - 1) / 12) AS sin_month, cos(2 * pi() * (month(date) - 1) / 12) AS cos_month,
             CAST(month(date) IN (3, 4, 5) AS INTEGER) AS season_summer,
             CAST(month(date) IN (6, 7, 8, 9, 10) AS INTEGER) AS season_rainy,
             temp_max - temp_min AS temp_range, lag(temp_max - temp_min) OVER ({_HW}) AS temp_range_lag_1,
             lag(temp_mean) OVER ({_HW}) + 0.5 * (lag(humidity_mean) OVER ({_HW}) / 100 - 0.1)
               * (lag(temp_mean) OVER ({_HW}) - 14) AS apparent_temp,
             lag(humidity_mean) OVER ({_HW}) AS humidity_lag_1,
             {", ".join(f"avg(temp_mean) OVER ({_HW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS temp_rolling_mean_{n}, "
                        f"stddev_samp(temp_mean) OVER ({_HW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS temp_rolling_std_{n}"
                        for n in (7, 30))},
             {", ".join(f"lag(temp_mean, {k}) OVER ({_HW}) AS temp_lag_{k}" for k in HO.HOURLY_TEMP_LAGS)}
      FROM hd),
hz AS (SELECT CAST(unnest(range(1, 6)) AS INTEGER) AS horizon)
SELECT f.station_id, f.date, hz.horizon, cur.datetime AS target_date,
       {", ".join(f"f.{c}" for c in HO.DAILY_ROLLUP_COLUMNS if c != "n_hours")},
       {", ".join(f"f.{c}" for c in HO.DAY_FEATURES)},
       {", ".join(_hourly_lag_mask_sql(k) for k in HO.HOURLY_TEMP_LAGS)}, cur.temp AS target
FROM f JOIN hz ON true JOIN cur ON cur.station_id = f.station_id AND cur.datetime = f.date + hz.horizon
"""


def provider_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the provider's hourly temperature forecasts, per station and lead time."""
    return HO.forecast_errors(tables.hourly_obs(spark, data_dir), tables.stations(spark, data_dir))


PROVIDER_FORECAST_ACCURACY_SQL = """
WITH o AS (SELECT * FROM hourly_obs WHERE source = 'obs' AND datetime IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY fetched_at DESC, batch_id DESC) = 1),
f AS (SELECT DISTINCT ON (station_id, datetime, batch_id) station_id, datetime, fetched_at, temp FROM hourly_obs WHERE source = 'fcst'),
p AS (SELECT f.station_id, f.temp - o.temp AS error,
             epoch_us(f.datetime) - epoch_us(f.fetched_at) - CAST(round(s.tz_offset_hours * 3600) AS BIGINT) * 1000000 AS ahead
      FROM f JOIN o USING (station_id, datetime) JOIN stations s USING (station_id))
SELECT station_id, CAST(floor(ahead / 3.6e9) AS INTEGER) AS lead_hours, count(*) AS n, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM p WHERE ahead > 0 AND error IS NOT NULL GROUP BY ALL
"""
