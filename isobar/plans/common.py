"""Building blocks shared by the query plans: current rows of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isobar.operators.current import current_daily, current_hourly
from isobar.operators.history import filter_range
from isobar.session import warehouse_dir
from isobar.sources import tables
from isobar.sources.snapshots import input_fingerprint, is_dir

# SQL of the current daily and hourly rows, for the DuckDB statements below.
CURRENT_DAILY_SQL = """
SELECT * FROM daily_obs WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY loaded_at DESC) = 1
"""

CURRENT_HOURLY_SQL = """
SELECT * FROM hourly_obs WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, datetime ORDER BY fetched_at DESC, batch_id DESC) = 1
"""


def current_daily_rows_of(spark: SparkSession, data_dir: str, start=None, end=None, columns=None) -> DataFrame:
    """Current daily rows, optionally restricted to an inclusive date range.

    The range filter is applied before deduplication (it is on the key, so the
    result is the same) and reaches the Parquet scan as a pushed filter.
    """
    df = tables.daily_obs(spark, data_dir)
    if columns is not None:
        keep = ["station_id", "datetime", "loaded_at", *[c for c in columns if c not in ("station_id", "datetime", "loaded_at")]]
        df = df.select(*keep)
    return current_daily(filter_range(df, "datetime", start, end))


def current_hourly_rows_of(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    df = tables.hourly_obs(spark, data_dir)
    if columns is not None:
        keep = ["station_id", "datetime", "fetched_at", "batch_id",
                *[c for c in columns if c not in ("station_id", "datetime", "fetched_at", "batch_id")]]
        df = df.select(*keep)
    return current_hourly(df)


def continued_root(spark: SparkSession, job: str, path: str) -> str:
    """Folder of a job that goes on where it stopped while the table at ``path`` grows.

    A table that is a folder of files keeps its folder here while files are
    added.  A table that is a single file can only be replaced, and a new
    file starts the job anew.
    """
    content = [] if is_dir(spark, path) else [path]
    return f"{warehouse_dir(spark)}/continued/{job}/{input_fingerprint(spark, content, {'job': job, 'table': path})}"
