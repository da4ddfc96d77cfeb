"""Streaming queries over the stored tables: each table is read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.plans.common import continued_root
from isobar.sources import tables
from isobar.sources.tables import table_path
from isobar.streaming import streams


def stream_upsert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed daily responses folded into the stored daily table as a stream;
    late corrections of any age still apply."""
    path = table_path(data_dir, "landed_files")
    # All stored versions: the stream's own merge picks the newest, so they are sorted once.
    history = tables.daily_obs(spark, data_dir).where("datetime IS NOT NULL").withColumn("updated_at", F.col("loaded_at"))
    return streams.upsert_daily_stream(spark, path, tables.landed_files(spark, data_dir).schema, history,
                                       continued_root(spark, "upsert_daily", path), max_files_per_trigger=None)


def stream_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollups of the first copy of each station-hour, kept current as hourly rows stream in."""
    path = table_path(data_dir, "hourly_obs")
    return streams.hourly_rollup_stream(spark, path, tables.hourly_obs(spark, data_dir).schema,
                                        continued_root(spark, "hourly_to_daily", path), max_files_per_trigger=None)
