"""Per-series operators for series too long for one task, such as minute data over decades.

The work is done in time buckets, each a task's worth of rows.  What a bucket
needs to know of the others is carried over from one summary row per bucket,
so results do not depend on the bucket length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "__bucket"


def _in_buckets(df: DataFrame, ts: str, days: int) -> DataFrame:
    return df.withColumn(BUCKET, F.floor(F.unix_date(F.to_date(ts)) / days))


def _earlier(key: str):
    return Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def run_spans(df: DataFrame, days: int, value: str = "tempmax", threshold: float = 35.0, min_rows: int = 5,
              key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Maximal runs of consecutive rows with ``value > threshold``, as ``history.run_spans`` finds them.

    A run is numbered by the other rows before it: those of its own bucket
    plus the totals of all earlier buckets, so its parts in several buckets
    share the number.
    """
    hot = F.coalesce(F.col(value) > F.lit(threshold), F.lit(False))
    order = Window.partitionBy(key, BUCKET).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = _in_buckets(df.select(key, ts, value), ts, days).withColumn("__hot", hot)
    totals = rows.groupBy(key, BUCKET).agg(F.count_if(~F.col("__hot")).alias("cold"))
    before = totals.select(key, BUCKET, F.coalesce(F.sum("cold").over(_earlier(key)), F.lit(0)).alias("before"))
    parts = rows.withColumn("run", F.count_if(~F.col("__hot")).over(order)).where("__hot").groupBy(key, BUCKET, "run").agg(
        F.min(ts).alias("start_date"), F.max(ts).alias("end_date"), F.count(F.lit(1)).alias("n_rows"), F.max(value).alias("peak"))
    runs = parts.join(before, [key, BUCKET]).groupBy(key, (F.col("before") + F.col("run")).alias("run"))
    return runs.agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("n_rows").alias("n_rows"),
                    F.max("peak").alias("peak")).where(F.col("n_rows") >= min_rows).drop("run")


def interpolate(df: DataFrame, columns: Sequence[str], days: int, key: str = "station_id", ts: str = "datetime",
                passthrough: Sequence[str] = ()) -> DataFrame:
    """Linear interpolation over row position, as ``features.interpolate`` does it.

    A gap at a bucket's edge looks up the nearest known value of the earlier or
    later buckets, with its place in the whole series.
    """
    within = Window.partitionBy(key, BUCKET)
    rows = _in_buckets(df.select(key, ts, *passthrough, *columns), ts, days)
    rows = rows.withColumn("__at", F.row_number().over(within.orderBy(ts)) - 1)
    known = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.col("__at").cast("long").alias("at"), F.col(c).alias("value")))
    ends = rows.groupBy(key, BUCKET).agg(
        F.count(F.lit(1)).alias("n"), *[F.min(known(c)).alias(f"first_{c}") for c in columns], *[F.max(known(c)).alias(f"last_{c}") for c in columns])
    placed = ends.withColumn("start", F.coalesce(F.sum("n").over(_earlier(key)), F.lit(0)))
    moved = lambda p: F.when(F.col(p).isNotNull(), F.struct((F.col(p)["at"] + F.col("start")).alias("at"), F.col(p)["value"].alias("value")))
    later = Window.partitionBy(key).orderBy(F.desc(BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.select(key, BUCKET, "start", *[F.last(moved(f"last_{c}"), ignorenulls=True).over(_earlier(key)).alias(f"before_{c}") for c in columns],
                            *[F.last(moved(f"first_{c}"), ignorenulls=True).over(later).alias(f"after_{c}") for c in columns])

    up, down = (within.orderBy(o).rowsBetween(Window.unboundedPreceding, Window.currentRow) for o in (F.asc(ts), F.desc(ts)))
    near = rows.select("*", *[F.last(known(c), ignorenulls=True).over(up).alias(f"prev_{c}") for c in columns],
                       *[F.last(known(c), ignorenulls=True).over(down).alias(f"next_{c}") for c in columns])

    def filled(c: str) -> Column:
        low, high = F.coalesce(moved(f"prev_{c}"), f"before_{c}"), F.coalesce(moved(f"next_{c}"), f"after_{c}")
        at = F.col("__at") + F.col("start")
        between = low["value"] + (high["value"] - low["value"]) * (at - low["at"]) / (high["at"] - low["at"])
        return F.when(F.col(c).isNotNull(), F.col(c)).when(low.isNotNull() & high.isNotNull(), between).otherwise(
            F.coalesce(low["value"], high["value"])).alias(c)

    return near.join(carried, [key, BUCKET]).select(key, ts, *passthrough, *map(filled, columns))
