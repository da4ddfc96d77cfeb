"""Hourly observations rolled up to days, and day-level features built on them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.current import latest_per_key
from isobar.operators.features import local_seconds

DAILY_ROLLUP_COLUMNS = [
    "n_hours", "temp_mean", "temp_min", "temp_max", "temp_std", "humidity_mean", "humidity_std",
    "windspeed_mean", "windspeed_max", "precip_sum", "pressure_mean", "cloudcover_mean",
    "feelslike_mean", "dew_mean", "precipprob_mean",
]


def rollup_aggregates(count: Column | None = None) -> list[Column]:
    """Aggregates of one station-day of hourly rows; nulls skipped, empty precip sum is 0."""
    return [
        (count if count is not None else F.count(F.lit(1))).alias("n_hours"),
        F.avg("temp").alias("temp_mean"), F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
        F.stddev_samp("temp").alias("temp_std"),
        F.avg("humidity").alias("humidity_mean"), F.stddev_samp("humidity").alias("humidity_std"),
        F.avg("windspeed").alias("windspeed_mean"), F.max("windspeed").alias("windspeed_max"),
        F.coalesce(F.sum("precip"), F.lit(0.0)).alias("precip_sum"),
        F.avg("pressure").alias("pressure_mean"), F.avg("cloudcover").alias("cloudcover_mean"),
        F.avg("feelslike").alias("feelslike_mean"), F.avg("dew").alias("dew_mean"),
        F.avg("precipprob").alias("precipprob_mean"),
    ]


def hourly_to_daily(current_hourly: DataFrame, key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Per station and local date: counts, means, extremes, spreads and the rain sum.

    A plain grouped aggregate: partial aggregation runs before the exchange, so
    only one partial row per station-day and map task is shuffled.
    """
    return current_hourly.groupBy(F.col(key), F.to_date(F.col(ts)).alias("date")).agg(*rollup_aggregates())


def current_days(hourly: DataFrame, key: str = "station_id", ts: str = "datetime", extra: Sequence[Column] = ()) -> DataFrame:
    """Daily rollups of the current version of every station-hour in a log of fetches.

    ``extra`` names further aggregates of a day's current rows.

    The log is shuffled once, by station and date: choosing the latest fetch of
    each hour and aggregating the day both run within that partitioning.
    """
    return days_of(hourly, [F.col("fetched_at").desc(), F.col("batch_id").desc()], key, ts, extra)


def days_of(hourly: DataFrame, order: Sequence[Column], key: str = "station_id", ts: str = "datetime", extra: Sequence[Column] = ()) -> DataFrame:
    """Daily rollups of the first copy of every station-hour under ``order``, as :func:`current_days` makes them."""
    by_day = hourly.where(F.col(ts).isNotNull()).withColumn("date", F.to_date(ts)).repartition(key, "date")
    chosen = latest_per_key(by_day, [key, "date", ts], order)
    return chosen.groupBy(key, "date").agg(*rollup_aggregates(), *extra)


def forecast_errors(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Errors of the provider's own hourly forecasts per station and whole hours of lead.

    Each row has two clocks: the local hour it is about and the moment it was
    fetched.  All copies of a station-hour meet in one task, where the last
    observed one serves every forecast of that hour, so there is no join of
    the log with itself and a station's rows spread over many tasks.
    """
    hour = Window.partitionBy("station_id", "datetime")
    rows = hourly.where("datetime IS NOT NULL").select("station_id", "datetime", "fetched_at", "batch_id", "source", "temp")
    observed = F.max(F.when(F.col("source") == "obs", F.struct("fetched_at", "batch_id", "temp"))).over(hour)["temp"]
    forecasts = rows.withColumn("observed", observed).where("source = 'fcst'")
    forecasts = latest_per_key(forecasts, ["station_id", "datetime", "batch_id"], [F.col("fetched_at").desc()])
    offsets = stations.select("station_id", F.round(F.col("tz_offset_hours") * 3600).cast("long").alias("offset"))
    local = F.unix_micros("fetched_at") + F.col("offset") * 1_000_000
    ahead = (local_seconds(F.col("datetime")) * 1_000_000).cast("long") - local
    pairs = forecasts.join(offsets, "station_id").select(
        "station_id", ahead.alias("ahead"), (F.col("temp") - F.col("observed")).alias("error")).where("ahead > 0 AND error IS NOT NULL")
    return pairs.groupBy("station_id", F.floor(F.col("ahead") / 3.6e9).cast("int").alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("bias"))


def diurnal_features(days: DataFrame, key: str = "station_id", ts: str = "date") -> DataFrame:
    """Diurnal range, its lag, and the apparent temperature of the previous row's means."""
    w = Window.partitionBy(key).orderBy(ts)
    rng = F.col("temp_max") - F.col("temp_min")
    t = F.lag("temp_mean", 1).over(w)
    h = F.lag("humidity_mean", 1).over(w)
    return days.select(key, ts, rng.alias("temp_range"), F.lag(rng, 1).over(w).alias("temp_range_lag_1"),
                       (t + F.lit(0.5) * (h / 100 - F.lit(0.1)) * (t - 14)).alias("apparent_temp"))


def calendar_horizon_pairs(days: DataFrame, targets: DataFrame, horizons: Sequence[int],
                           key: str = "station_id", ts: str = "date", target_ts: str = "datetime",
                           target_value: str = "temp", keep: Sequence[str] = ("temp_mean",)) -> DataFrame:
    """Pair each day with the target value exactly h calendar days later.

    Horizons are generated per feature day and joined on (series, target date),
    an equi-join: each feature day meets at most one target row per horizon.
    """
    hz = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon")
    left = days.select(key, ts, *keep, hz).withColumn("target_date", F.date_add(F.col(ts), F.col("horizon")))
    right = targets.select(F.col(key), F.col(target_ts).alias("target_date"), F.col(target_value).alias("target"))
    return left.join(right, [key, "target_date"], "inner").select(
        key, ts, F.col("horizon").cast("int").alias("horizon"), "target_date", *keep, "target")


# Row lags of the daily mean temperature used by the hourly-based models,
# and the lags each horizon uses: [1, 24] for one day ahead, else [1, h, 7].
HOURLY_TEMP_LAGS = [1, 2, 3, 4, 5, 7, 24]


def temp_lags_for(h: int) -> list[int]:
    return [1, 24] if h == 1 else list(dict.fromkeys([1, h, 7]))


DAY_FEATURES = ["month", "dayofyear", "sin_day", "cos_day", "sin_month", "cos_month", "season_summer",
                "season_rainy", "temp_range", "temp_range_lag_1", "apparent_temp", "humidity_lag_1",
                "temp_rolling_mean_7", "temp_rolling_std_7", "temp_rolling_mean_30", "temp_rolling_std_30"]


def day_features(days: DataFrame, key: str = "station_id", ts: str = "date") -> DataFrame:
    """Day-level features of hourly rollups, all in one Window operator per station.

    Same-day aggregates stay; calendar and season columns (day of year over
    365); diurnal range and its lag; the apparent temperature of the previous
    row's means; humidity lag; trailing 7- and 30-row temperature mean and
    spread; and every temperature lag in ``HOURLY_TEMP_LAGS``.
    """
    w = Window.partitionBy(key).orderBy(ts)
    doy = F.dayofyear(ts)
    month = F.month(ts)
    two_pi = F.lit(2 * math.pi)
    rng = F.col("temp_max") - F.col("temp_min")
    t = F.lag("temp_mean", 1).over(w)
    h = F.lag("humidity_mean", 1).over(w)
    cols = [month.alias("month"), doy.alias("dayofyear"),
            F.sin(two_pi * doy / 365).alias("sin_day"), F.cos(two_pi * doy / 365).alias("cos_day"),
            F.sin(two_pi * (month - 1) / 12).alias("sin_month"), F.cos(two_pi * (month - 1) / 12).alias("cos_month"),
            month.isin(3, 4, 5).cast("int").alias("season_summer"),
            month.isin(6, 7, 8, 9, 10).cast("int").alias("season_rainy"),
            rng.alias("temp_range"), F.lag(rng, 1).over(w).alias("temp_range_lag_1"),
            (t + F.lit(0.5) * (h / 100 - F.lit(0.1)) * (t - 14)).alias("apparent_temp"),
            h.alias("humidity_lag_1")]
    for n in (7, 30):
        frame = w.rowsBetween(-n, -1)
        cols += [F.avg("temp_mean").over(frame).alias(f"temp_rolling_mean_{n}"),
                 F.stddev_samp("temp_mean").over(frame).alias(f"temp_rolling_std_{n}")]
    cols += [F.lag("temp_mean", k).over(w).alias(f"temp_lag_{k}") for k in HOURLY_TEMP_LAGS]
    rollup = [c for c in DAILY_ROLLUP_COLUMNS if c != "n_hours"]
    return days.select(key, ts, *rollup, *cols)
