"""Readers for the stored weather tables.

Tables are Parquet, one folder or file per table below a data folder.  Reads
are lazy, so column pruning and date filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)

from isobar import schema as S
from isobar.sources.snapshots import exists

# Text exports keep timestamps to the microsecond (instants with their
# offset) and keep text exactly as stored, surrounding spaces included.
CSV_TIME_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
                    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

TABLES = ("stations", "daily_obs", "hourly_obs", "landed_files", "model_runs", "model_trees", "explain_requests")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def daily_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_obs")


def hourly_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hourly_obs")


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_trees")


def explain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "explain_requests")


def daily_schema():
    """Declared schema of the stored daily table (text exports use the same columns)."""
    text = {"name", "address", "resolvedAddress", "preciptype", "conditions", "description", "icon", "source"}
    fields = []
    for c in S.DAILY_COLUMNS:
        if c == "station_id":
            t = LongType()
        elif c == "datetime":
            t = DateType()
        elif c in ("sunrise", "sunset"):
            t = TimestampNTZType()
        elif c == "loaded_at":
            t = TimestampType()
        elif c in text:
            t = StringType()
        else:
            t = DoubleType()
        fields.append(StructField(c, t, True))
    return StructType(fields)


def read_observations(spark: SparkSession, paths: list[str], schema=None) -> DataFrame:
    """Read headered CSV exports with a declared schema; a missing path gives an empty table.

    Unparseable values become null (PERMISSIVE mode) instead of failing the read.
    """
    schema = schema or daily_schema()
    present = [p for p in paths if exists(spark, p)]
    if not present:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
            .options(**CSV_TIME_OPTIONS).csv(present))


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df`` as Parquet or headered CSV."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).options(**CSV_TIME_OPTIONS).csv(path)
    else:
        writer.parquet(path)
