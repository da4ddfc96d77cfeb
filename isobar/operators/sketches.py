"""Quantile sketches of stored measures, kept per calendar month so that new rows touch only their months."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.operators.current import current_daily, latest_per_key
from isobar.sources.snapshots import DeltaLog

#: Size of a sketch: ranks of its quantiles are off by about a third of a percent.
SKETCH_SIZE = 1000
SKETCHES = "station_id LONG, month DATE, column STRING, as_of TIMESTAMP, n LONG, total DOUBLE, min DOUBLE, max DOUBLE, sketch BINARY"


def newest_sketches(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["station_id", "month", "column"], [F.col("as_of").desc()])


def month_sketches(current: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count, sum, extremes and a quantile sketch per station, calendar month and measure."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in measures])
    values = current.select("station_id", F.trunc("datetime", "MM").alias("month"), F.inline(pairs))
    return values.groupBy("station_id", "month", "column").agg(
        F.count("value").alias("n"), F.sum("value").alias("total"), F.min("value").alias("min"), F.max("value").alias("max"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))


def refresh_sketches(daily: DataFrame, log: DeltaLog, measures: Sequence[str]) -> None:
    """Bring the sketches up to date with the daily log.

    A corrected value cannot be taken out of a sketch, so the months of rows
    loaded since the last refresh are sketched anew, from those months' rows
    alone; all others stay as they are.
    """
    done = log.read().agg(F.max("as_of")).first()[0]
    rows = daily.where("datetime IS NOT NULL")
    fresh = rows if done is None else rows.where(F.col("loaded_at") > F.lit(done))
    newest = fresh.agg(F.max("loaded_at")).first()[0]
    if newest is None:
        return
    if done is not None:
        touched = fresh.select("station_id", F.trunc("datetime", "MM").alias("month")).distinct()
        months = [r[0] for r in touched.select("month").distinct().collect()]  # at most one for each month of the calendar
        within = [(F.col("datetime") >= F.lit(m)) & (F.col("datetime") < F.add_months(F.lit(m), 1)) for m in months]
        rows = rows.where(reduce(or_, within)).withColumn("month", F.trunc("datetime", "MM")).join(touched, ["station_id", "month"], "left_semi").drop("month")
    current = current_daily(rows.select("station_id", "datetime", "loaded_at", *measures))
    sketches = month_sketches(current, measures).withColumn("as_of", F.lit(newest))
    log.append(sketches.select(*log.schema.fieldNames()), f"{len(log.versions.published_versions()):012d}")


def merged_quantiles(sketches: DataFrame, ranks: Sequence[float]) -> DataFrame:
    """Per station, measure and month of the year: exact count, mean and extremes, and quantiles of the merged sketches."""
    merged = sketches.where("n > 0").groupBy("station_id", "column", F.month("month").alias("month")).agg(
        F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("mean"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q)}") for q in ranks]
    return merged.select("station_id", "column", "month", "n", "mean", "min", *quantiles, "max")
