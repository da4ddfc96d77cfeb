"""Compare models that learn from daily rows with models that learn from hourly ones.

Both families are trained and tested on the same pairs of an origin day and a
day some days later, so their errors differ by their input alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import schema
from isobar.ml import models as MM
from isobar.operators import features as FE
from isobar.operators.hourly import DAILY_ROLLUP_COLUMNS

#: Boosting that settles within few rounds, as models learn only the change from the last known temperature.
FAMILY_PARAMS = {"n_estimators": 20, "learning_rate": 0.1, "max_depth": 4, "min_data_in_leaf": 20, "bagging_fraction": 1.0, "seed": 42}
DAILY_INPUTS = ["tempmax", "tempmin", "feelslike", "dew", "humidity", "precip", "windspeed", "winddir", "pressure",
                "cloudcover", "solarradiation", "uvindex"]
RESULT = "horizon INT, family STRING, n_train BIGINT, n_test BIGINT, mae DOUBLE, rmse DOUBLE, r2 DOUBLE"


def day_features(days: DataFrame, temperature: str, inputs: Sequence[str], family: str, ts: str) -> DataFrame:
    """A vector of features for every day, from that day and earlier ones only.

    ``{family}_base`` is the last known temperature, and changes of it are features.
    """
    known = FE.fill_from_past(days, [temperature, *inputs], ts=ts)
    order = FE.series_window(ts=ts)
    value = F.col(temperature)
    changes = [value - F.lag(value, k).over(order) for k in schema.TEMP_LAGS]
    changes += [value - F.avg(value).over(order.rowsBetween(-n, -1)) for n in schema.TEMP_WINDOWS]
    year = 2 * 3.141592653589793 * F.dayofyear(ts) / 365.25
    features = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in (value, *map(F.col, inputs), *changes, F.sin(year), F.cos(year))])
    return known.select("station_id", F.col(ts).alias("datetime"), value.alias(f"{family}_base"), features.alias(f"{family}_features"))


def comparison_pairs(daily: DataFrame, rollups: DataFrame) -> DataFrame:
    """Origin days known on both sides, with their part, features and the temperature 1 to 5 calendar days later.

    Training targets that reach into a station's test part are left out.
    """
    dated = Window.partitionBy("station_id").orderBy(F.unix_date("datetime"))
    later = [F.max("temp").over(dated.rangeBetween(h, h)).alias(f"later_{h}") for h in schema.HORIZONS]
    origins = daily.select("station_id", "datetime", "temp", *later).where("temp IS NOT NULL")
    rows = origins.join(day_features(daily, "temp", DAILY_INPUTS, "daily", "datetime"), ["station_id", "datetime"]).join(
        day_features(rollups, "temp_mean", [c for c in DAILY_ROLLUP_COLUMNS if c != "temp_mean"], "hourly", "date"), ["station_id", "datetime"])
    series = Window.partitionBy("station_id")
    placed = rows.withColumn("test", F.row_number().over(series.orderBy("datetime")) > F.floor(F.count(F.lit(1)).over(series) * 4 / 5))
    first_test = F.min(F.when(F.col("test"), F.col("datetime"))).over(series)
    targets = [F.when(F.col("test") | (F.date_add("datetime", h) < F.coalesce(first_test, F.lit("9999-12-31").cast("date"))), F.col(f"later_{h}")).alias(f"later_{h}")
               for h in schema.HORIZONS]
    return placed.select("test", "temp", *[f"{f}_{part}" for f in ("daily", "hourly") for part in ("base", "features")], *targets)


def compare_families(spark: SparkSession, daily: DataFrame, rollups: DataFrame, params: dict | None = None) -> DataFrame:
    """Test errors of both families and of persistence for each horizon that has test pairs."""
    params = {**FAMILY_PARAMS, **(params or {})}
    pairs = MM.sized_checkpoint(comparison_pairs(daily, rollups), 2 * (len(DAILY_INPUTS) + len(DAILY_ROLLUP_COLUMNS)), spark)
    sizes = pairs.groupBy("test").agg(*[F.count(f"later_{h}").alias(str(h)) for h in schema.HORIZONS]).collect()
    count = {test: {h: next((r[str(h)] for r in sizes if r["test"] == test), 0) for h in schema.HORIZONS} for test in (False, True)}

    def errors(job: tuple[int, str]) -> tuple:
        h, family = job
        n_train, n_test = count[False][h], count[True][h]
        known = pairs.where(F.col(f"later_{h}").isNotNull())
        if family == "persistence":
            found = MM.metrics_of(known.where("test").withColumn("prediction", F.col("temp")), f"later_{h}")
        elif not n_train:
            found = {"mae": None, "rmse": None, "r2": None}
        else:
            base = F.coalesce(f"{family}_base", "temp")
            rows = known.select("test", f"later_{h}", base.alias("base"), (F.col(f"later_{h}") - base).alias("change"),
                                array_to_vector(F.col(f"{family}_features")).alias("features"))
            model = MM.regressor(params, "change").fit(rows.where("NOT test"))
            scored = model.transform(rows.where("test")).withColumn("prediction", F.col("prediction") + F.col("base"))
            found = MM.metrics_of(scored, f"later_{h}")
        return h, family, n_train, n_test, found["mae"], found["rmse"], found["r2"]

    jobs = [(h, family) for h in schema.HORIZONS if count[True][h] for family in ("daily", "hourly", "persistence")]
    with ThreadPoolExecutor(max_workers=8) as pool:
        return spark.createDataFrame(list(pool.map(errors, jobs)), RESULT)
