"""How much of the history that a training run saw has changed since.

The daily table is a log, so every day has versions.  A run saw the version
that was current when it was trained.  Comparing every run with every day
would grow with both; instead each version becomes an event that changes a
station's totals from its load time on, and one sweep in time order gives the
totals at every training time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.operators.current import latest_per_key

RUN = ["run_id", "station_id", "trained_at"]
TOTALS = ["seen", "revised", "compared", "change"]


def version_events(daily: DataFrame) -> DataFrame:
    """What each version of a day adds to its station's totals when it is loaded.

    Totals are the days seen, those whose temperature now differs (``revised``),
    those of them with both temperatures (``compared``) and their summed
    distance (``change``).  ``place`` numbers the station's days by date.
    """
    versions = latest_per_key(daily.where("datetime IS NOT NULL").select("station_id", "datetime", "loaded_at", "temp"),
                              ["station_id", "datetime", "loaded_at"], [F.col("temp").desc()])
    day = Window.partitionBy("station_id", "datetime")
    newest = F.max(F.struct("loaded_at", "temp")).over(day)["temp"]
    differs = ~F.col("temp").eqNullSafe(newest)
    distance = F.when(differs, F.abs(F.col("temp") - newest))
    state = {"seen": F.lit(1), "revised": differs.cast("int"), "compared": distance.isNotNull().cast("int"),
             "change": F.coalesce(distance, F.lit(0.0))}
    now = versions.select("station_id", "datetime", "loaded_at", *[v.alias(k) for k, v in state.items()])
    before = day.orderBy("loaded_at")
    steps = [(F.col(k) - F.coalesce(F.lag(k).over(before), F.lit(0))).alias(k) for k in TOTALS]
    place = (F.dense_rank().over(Window.partitionBy("station_id").orderBy("datetime")) - 1).alias("place")
    return now.select("station_id", "datetime", "loaded_at", *steps).select("station_id", "loaded_at", *TOTALS, place)


def training_revisions(daily: DataFrame, runs: DataFrame) -> DataFrame:
    """Per successful run: days seen, revised since, backfilled before its newest day, and new.

    Runs of a station look only at that station.  Pooled runs look at every
    station, one row each, and are added up.
    """
    listed = runs.where("status = 'success'").select(*RUN).distinct()
    events = version_events(daily)
    sizes = events.groupBy("station_id").agg((F.max("place") + 1).alias("days"))
    pooled = listed.where("station_id IS NULL").select(F.collect_list(F.struct(*RUN))).scalar()
    everywhere = sizes.withColumn("run", F.explode(pooled)).select("station_id", "days", "run")
    own = sizes.join(listed.where("station_id IS NOT NULL"), "station_id").select("station_id", "days", F.struct(*RUN).alias("run"))
    asked = own.unionByName(everywhere).withColumn("at", F.col("run.trained_at"))

    # Versions loaded at the very moment of the training were seen.
    sweep = Window.partitionBy("station_id").orderBy("at", F.col("run").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = events.withColumnRenamed("loaded_at", "at").unionByName(asked, allowMissingColumns=True)
    totals = both.select("run", "days", *[F.coalesce(F.sum(k).over(sweep), F.lit(0)).alias(k) for k in TOTALS],
                         F.max("place").over(sweep).alias("newest")).where("run IS NOT NULL")
    # Of the days before the newest seen one, those not seen have been filled in since.
    filled = F.when(F.col("seen") > 0, F.col("newest") + 1 - F.col("seen")).otherwise(0)
    found = totals.select("run.*", *TOTALS, filled.alias("filled"), (F.col("days") - F.col("seen") - filled).alias("new"))
    whole = found.unionByName(listed, allowMissingColumns=True).groupBy(*RUN)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    return whole.agg(count("seen").alias("days_seen"), count("revised").alias("days_revised"),
                     F.when(F.sum("compared") > 0, F.sum("change") / F.sum("compared")).alias("mean_abs_change"),
                     count("filled").alias("days_backfilled"), count("new").alias("days_new"))
