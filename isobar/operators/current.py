"""Current versions of append-only observation logs, and merges into them.

The stored tables are logs: a station-day (or station-hour) can be appended
several times, as exact copies or as re-fetched versions.  The current row is
the latest version.  We select it with ``row_number() = 1`` over the
(station, time) key: Spark plans that as a partial WindowGroupLimit *before*
the shuffle, so repeated copies of a hot key collapse map-side and the
exchange carries at most one row per key and map partition.  Keys are
(station, day) or (station, hour), so a station with many rows still spreads
across many reducers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (descending recency)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def current_daily(daily: DataFrame, key: str = "station_id", ts: str = "datetime",
                  version: str = "loaded_at") -> DataFrame:
    """Current daily rows: per (station, date) the row with the latest ``loaded_at``.

    Rows tied on the version time are exact copies, so the choice among them
    does not matter.  Rows with a null date are not observations and are
    dropped.
    """
    return latest_per_key(daily.where(F.col(ts).isNotNull()), [key, ts], [F.col(version).desc()])


def current_hourly(hourly: DataFrame, key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Current hourly rows: per (station, hour) the latest fetch, ties to the larger batch.

    Rows are shuffled before they are sorted: most hours have few copies, and
    a task that sorts what it read would hold a whole input split in memory.
    """
    return latest_per_key(hourly.where(F.col(ts).isNotNull()).repartition(key, ts), [key, ts],
                          [F.col("fetched_at").desc(), F.col("batch_id").desc()])


def upsert(original: DataFrame, batch: DataFrame, keys: Sequence[str], flag: str | None = None) -> DataFrame:
    """Merge ``batch`` into ``original``: per key the batch row wins whole.

    Both sides are unioned by column name (a column one side lacks is null
    there), and per key the batch row is kept, nulls included.  ``batch`` must
    already hold one row per key.  ``flag`` names an optional boolean column
    telling which side won.
    """
    tagged = (original.withColumn("__side", F.lit(0))
              .unionByName(batch.withColumn("__side", F.lit(1)), allowMissingColumns=True))
    merged = latest_per_key(tagged, keys, [F.col("__side").desc()])
    if flag:
        merged = merged.withColumn(flag, F.col("__side") == 1)
    return merged.drop("__side")


def new_keys(batch: DataFrame, history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``batch`` that have no row at all in ``history``."""
    return batch.select(*keys).distinct().join(history.select(*keys), list(keys), "left_anti")


def basic_clean(daily: DataFrame, drop: Sequence[str]) -> DataFrame:
    """Drop exact duplicate rows (nulls compare equal), then descriptive columns."""
    return daily.dropDuplicates().drop(*drop)
