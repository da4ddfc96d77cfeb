"""Models of the chance of rain one to five days ahead, tested beside the humidity formula."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar import schema
from isobar.functions import indices as I
from isobar.ml import models as MM
from isobar.operators import features as FE

INPUTS = ["precip", "precipprob", "humidity", "cloudcover", "pressure", "dew", "temp", "solarradiation"]
WET_WINDOWS = [3, 7, 30, 365]
FEATURES = [*INPUTS, "wet", *[f"wet_share_{n}" for n in WET_WINDOWS], "humidity_mean_7", "pressure_change",
            "sin_day", "cos_day", "sin_half", "cos_half", "humidity_mean_60"]
RESULT = "horizon INT, method STRING, n_train BIGINT, n_test BIGINT, wet_share DOUBLE, brier DOUBLE"


def rain_pairs(current: DataFrame) -> DataFrame:
    """Features of every current row from that row and earlier ones, and whether it rained 1 to 5 rows later.

    Training rows whose later row belongs to the station's test part have no outcome there.
    """
    order = FE.series_window()
    rows = current.select("station_id", "datetime", F.col("precip").alias("rain"), F.col("humidity").alias("moist"), *INPUTS)
    known = FE.fill_from_past(rows, INPUTS, passthrough=["rain", "moist"])
    wet = (F.col("precip") > 0).cast("double")
    day = 2 * 3.141592653589793 * F.dayofyear("datetime") / 365.25
    position, n = F.row_number().over(order) - 1, F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    cut = F.floor(n * 4 / 5)
    outcomes = [F.when((position >= cut) | (position + h < cut), (F.lead("rain", h).over(order) > 0).cast("double")).alias(f"rain_{h}")
                for h in schema.HORIZONS]
    mean = lambda value, n: F.avg(value).over(order.rowsBetween(1 - n, 0))
    wide = known.select(
        *INPUTS, wet.alias("wet"), *[mean(wet, n).alias(f"wet_share_{n}") for n in WET_WINDOWS], mean("humidity", 7).alias("humidity_mean_7"),
        (F.col("pressure") - F.lag("pressure", 1).over(order)).alias("pressure_change"), F.sin(day).alias("sin_day"), F.cos(day).alias("cos_day"),
        F.sin(2 * day).alias("sin_half"), F.cos(2 * day).alias("cos_half"), mean("moist", 60).alias("moist"), (position >= cut).alias("test"), *outcomes)
    filled = [F.coalesce(F.col(c if c != "humidity_mean_60" else "moist"), F.lit(0.0)).alias(c) for c in FEATURES]
    return wide.select("test", (I.precip_chance(F.col("moist")) / 100).alias("formula"), *filled, *[f"rain_{h}" for h in schema.HORIZONS])


def train_rain_models(spark: SparkSession, current: DataFrame, uri: str) -> DataFrame:
    """Fit one model per horizon, save them with their feature list, and test them on the later part of each station.

    Squared errors are compared with those of the humidity formula and of the mean training outcome.
    """
    pairs = MM.sized_checkpoint(rain_pairs(current), len(FEATURES), spark)

    def one(h: int) -> tuple[object, list[tuple]]:
        outcome = F.col(f"rain_{h}")
        sums = pairs.agg(F.count(F.when(~F.col("test"), outcome)).alias("n_train"), F.avg(F.when(~F.col("test"), outcome)).alias("base"),
                         F.count(F.when(F.col("test"), outcome)).alias("n_test"), F.avg(F.when(F.col("test"), outcome)).alias("wet")).first()
        if not sums["n_test"]:
            return None, []
        known = MM.assembler(FEATURES).transform(pairs.where(outcome.isNotNull()))
        test, model, base = known.where("test"), None, F.lit(sums["base"]).cast("double")
        chance = F.lit(None).cast("double")
        if sums["n_train"]:
            fit = LogisticRegression(labelCol=f"rain_{h}", regParam=0.02, maxIter=60, tol=1e-5)
            model = fit.fit(known.where("NOT test"))
            test, chance = model.transform(test), vector_to_array("probability")[1]
        brier = lambda guess: F.avg((guess - outcome) * (guess - outcome))
        found = test.agg(brier(chance).alias("model"), brier(F.col("formula")).alias("formula"), brier(base).alias("base_rate")).first()
        return model, [(h, method, sums["n_train"], sums["n_test"], sums["wet"], found[method]) for method in ("model", "formula", "base_rate")]

    with ThreadPoolExecutor(max_workers=len(schema.HORIZONS)) as pool:
        results = dict(zip(schema.HORIZONS, pool.map(one, schema.HORIZONS)))
    MM.save_bundle(spark, uri, {h: model for h, (model, _) in results.items() if model is not None}, {"features": FEATURES}, "rain_lead")
    return spark.createDataFrame([row for _, rows in results.values() for row in rows], RESULT)
