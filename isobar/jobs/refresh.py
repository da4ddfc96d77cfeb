"""Refresh job: bring every station's stored daily history up to date.

Plan one fetch range per station (the day after its last current date, else
its default start, up to ``as_of``), take the landed rows inside that range
(ingested with quarantine), upsert them into the current rows, publish the
result as a new snapshot version and report per station.  The snapshot
version is derived from the inputs and ``as_of``, so a rerun after a stop
rewrites the same unpublished version and publishes it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar import schema
from isobar.operators.current import current_daily, upsert
from isobar.plans.ingest import ingest_landed_daily
from isobar.session import warehouse_dir
from isobar.sources import landed as L
from isobar.sources import tables
from isobar.sources.snapshots import SnapshotTable, input_fingerprint
from isobar.sources.tables import table_path

DEFAULT_AS_OF = "2027-01-01"


def plan_ranges(stations: DataFrame, current: DataFrame, as_of: str, days_back: int | None = None,
                since: str | None = None) -> DataFrame:
    """Per station: planned_start and the end ``as_of``.

    By default the day after the station's last current date, else its
    default start; ``days_back`` plans the last N days instead, ``since`` a
    fixed first date.
    """
    end = F.lit(as_of).cast("date")
    if days_back is not None:
        start = F.date_sub(end, days_back)
    elif since is not None:
        start = F.lit(since).cast("date")
    else:
        start = None
    last = current.groupBy("station_id").agg(F.max("datetime").alias("__last"))
    j = stations.select("station_id", "default_start_date").join(last, "station_id", "left")
    if start is None:
        start = F.coalesce(F.date_add("__last", 1), F.col("default_start_date"))
    return j.select("station_id", start.alias("planned_start"), end.alias("planned_end"))


def refreshed_rows(spark: SparkSession, data_dir: str, as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Planned ranges, current rows, and current rows with the landed rows of the ranges merged in."""
    stations = tables.stations(spark, data_dir)
    current = current_daily(tables.daily_obs(spark, data_dir))
    plan = plan_ranges(stations, current, as_of)
    staged = ingest_landed_daily(spark, data_dir)
    in_range = (staged.join(plan, "station_id")
                .where(F.col("planned_start").isNotNull() & (F.col("datetime") >= F.col("planned_start"))
                       & (F.col("datetime") <= F.col("planned_end"))))
    batch = L.latest_per_day(in_range).withColumn("loaded_at", F.col("landed_at")).drop(
        "file_id", "landed_at", "planned_start", "planned_end")
    merged = upsert(current.select(*schema.DAILY_COLUMNS), batch, ["station_id", "datetime"])
    return plan, current, merged.select(*schema.DAILY_COLUMNS, *[c for c in merged.columns if c not in schema.DAILY_COLUMNS])


def refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Run the refresh; returns (published snapshot, per-station report)."""
    plan, current, merged = refreshed_rows(spark, data_dir, as_of)
    version = input_fingerprint(spark, [table_path(data_dir, t) for t in ("stations", "daily_obs", "landed_files")],
                                {"job": "refresh", "as_of": as_of})
    path = SnapshotTable(spark, f"{warehouse_dir(spark)}/snapshots/refreshed_daily").publish(
        merged, version, sort_by=["station_id", "datetime"])
    after = spark.read.parquet(path)
    before = current.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows_before"))
    post = after.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows_after"),
                                           F.min("datetime").alias("first_date"), F.max("datetime").alias("last_date"))
    report = (plan.join(before, "station_id", "left").join(post, "station_id", "left")
              .select("station_id", "planned_start",
                      F.coalesce("rows_before", F.lit(0)).cast("long").alias("rows_before"),
                      F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
                      (F.coalesce("rows_after", F.lit(0)) - F.coalesce("rows_before", F.lit(0))).cast("long").alias("new_dates"),
                      "first_date", "last_date"))
    return after, report


def refresh_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-station report of the refresh: planned start, rows before and after,
    new dates and the date range after the upsert."""
    return refresh(spark, data_dir, as_of)[1]
