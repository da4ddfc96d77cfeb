"""Time-series features over per-series windows.

Offsets and frames count rows, not days: a missing date is not a gap.  All
window columns of one query are built in a single ``select`` over one window
specification, which Spark plans as one sort and one Window operator per
series partition.  Trailing windows exclude the current row, so no feature
reads a later row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def series_window(key: str = "station_id", ts: str = "datetime"):
    return Window.partitionBy(key).orderBy(ts)


def calendar_columns(ts: Column) -> list[Column]:
    """Calendar, cyclical and season columns of a date."""
    doy = F.dayofyear(ts)
    month = F.month(ts)
    weekday = F.weekday(ts)
    two_pi = 2 * math.pi
    return [
        doy.alias("dayofyear"), month.alias("month"), weekday.alias("weekday"),
        (weekday >= 5).cast("int").alias("is_weekend"), F.quarter(ts).alias("quarter"),
        F.sin(F.lit(two_pi) * doy / 365.25).alias("sin_day"), F.cos(F.lit(two_pi) * doy / 365.25).alias("cos_day"),
        F.sin(F.lit(two_pi) * (month - 1) / 12).alias("sin_month"), F.cos(F.lit(two_pi) * (month - 1) / 12).alias("cos_month"),
        month.isin(12, 1, 2, 3).cast("int").alias("season_dry"),
        month.isin(4, 5).cast("int").alias("season_transition1"),
        month.isin(6, 7, 8, 9, 10).cast("int").alias("season_wet"),
        (month == 11).cast("int").alias("season_transition2"),
    ]


def trend(key: str = "station_id", ts: str = "datetime") -> Column:
    """Zero-based row position within the series."""
    return (F.row_number().over(series_window(key, ts)) - 1).cast("int")


def local_seconds(local: Column) -> Column:
    """Seconds of a local wall-clock time since 1970, whatever the session's time zone."""
    clock = F.hour(local) * 3600 + F.minute(local) * 60 + F.extract(F.lit("SECOND"), local).cast("double")
    return F.unix_date(F.to_date(local)) * F.lit(86400) + clock


def daylight_hours(sunrise: Column, sunset: Column) -> Column:
    """Sunset minus sunrise in fractional hours; null when either is null."""
    return (local_seconds(sunset) - local_seconds(sunrise)) / 3600


def lag_diff_roll(value: Column, prefix: str, lags: Sequence[int], windows: Sequence[int],
                  key: str = "station_id", ts: str = "datetime", interleave: bool = True) -> list[Column]:
    """``{prefix}lag_k``, ``{prefix}dk`` and trailing ``rolling_mean_n``/``rolling_std_n``.

    Rolling statistics cover the previous n rows, the current row excluded;
    the mean needs one non-null value and the sample std two.
    """
    w = series_window(key, ts)
    lag_cols, diff_cols = [], []
    for k in lags:
        lagged = F.lag(value, k).over(w)
        lag_cols.append(lagged.alias(f"{prefix}lag_{k}"))
        diff_cols.append((value - lagged).alias(f"{prefix}d{k}"))
    out: list[Column] = []
    if interleave:
        for a, b in zip(lag_cols, diff_cols):
            out += [a, b]
    else:
        out += lag_cols + diff_cols
    for n in windows:
        frame = w.rowsBetween(-n, -1)
        out += [F.avg(value).over(frame).alias(f"{prefix}rolling_mean_{n}"),
                F.stddev_samp(value).over(frame).alias(f"{prefix}rolling_std_{n}")]
    return out


def lag_diff_roll_many(df: DataFrame, columns: Sequence[str], lags: Sequence[int], windows: Sequence[int],
                       position: str = "position", key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Replace double columns by what :func:`lag_diff_roll` gives for each, under the prefix ``{column}_``.

    Spark computes a trailing frame anew for each row, which takes long for
    hundreds of window columns.  Here numpy takes a batch of rows at once, and
    only the last few rows are carried over to the next batch.  ``df`` must
    come from a window over ``key``, so that each series lies within one
    partition; ``position`` is the zero-based place of a row in its series.
    """
    size, kept = max(*lags, *windows), [c for c in df.columns if c not in columns]
    kinds = [f"{kind}{k}" for k in lags for kind in ("lag_", "d")] + [f"rolling_{kind}_{n}" for n in windows for kind in ("mean", "std")]
    names = [f"{c}_{kind}" for kind in kinds for c in columns]

    def add_columns(batches):
        values, known = np.zeros((len(columns), size)), np.zeros((len(columns), size), bool)
        for batch in batches:
            new = [batch.column(c) for c in columns]
            value = np.stack([x.fill_null(0.0).to_numpy(zero_copy_only=False) for x in new])
            valid = np.stack([x.is_valid().to_numpy(zero_copy_only=False) for x in new])
            values, known = np.hstack([values[:, -size:], value]), np.hstack([known[:, -size:], valid])
            place = batch.column(position).to_numpy()
            before = lambda k: (values[:, size - k:-k], known[:, size - k:-k] & (place >= k))
            found = []
            with np.errstate(all="ignore"):
                for k in lags:
                    earlier, held = before(k)
                    found += [(earlier, held), (value - earlier, held & valid)]
                for n in windows:
                    count, total, mean, square = np.zeros((4, *value.shape))
                    for k in range(n, 0, -1):  # from the oldest row on; the squares by Welford's method
                        earlier, held = before(k)
                        count += held
                        total += np.where(held, earlier, 0.0)
                        off = np.where(held, earlier - mean, 0.0)
                        step = off / np.maximum(count, 1)
                        mean += step
                        square += off * (off - step)
                    found += [(total / count, count > 0), (np.sqrt(square / (count - 1)), count > 1)]
            added = [pa.array(x, mask=~held) for several in found for x, held in zip(*several)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added], names=[*kept, *names])

    fields = [df.schema[c] for c in kept] + [StructField(name, DoubleType()) for name in names]
    return df.sortWithinPartitions(key, ts).mapInArrow(add_columns, StructType(fields))


def lead_targets(value: Column, horizons: Sequence[int], name: str = "temp",
                 key: str = "station_id", ts: str = "datetime") -> list[Column]:
    w = series_window(key, ts)
    return [F.lead(value, h).over(w).alias(f"{name}_lead_{h}") for h in horizons]


def interpolate(df: DataFrame, columns: Sequence[str], key: str = "station_id", ts: str = "datetime",
                passthrough: Sequence[str] = ()) -> DataFrame:
    """Linear interpolation over row position, edges taking the nearest value.

    For each column the previous and next non-null values and their positions
    come from running frames in ascending and descending order.  A frame
    ending at ``unboundedFollowing`` would be recomputed per row; the
    descending running frame is linear.
    """
    pos = (F.row_number().over(series_window(key, ts)) - 1).alias("__pos")
    base = df.select(key, ts, *passthrough, *columns, pos)
    fwd = Window.partitionBy(key).orderBy(F.col(ts).asc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bwd = Window.partitionBy(key).orderBy(F.col(ts).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = []
    for c in columns:
        v = F.col(c)
        p = F.when(v.isNotNull(), F.col("__pos"))
        cols += [F.last(v, ignorenulls=True).over(fwd).alias(f"__pv_{c}"),
                 F.last(p, ignorenulls=True).over(fwd).alias(f"__pp_{c}"),
                 F.last(v, ignorenulls=True).over(bwd).alias(f"__nv_{c}"),
                 F.last(p, ignorenulls=True).over(bwd).alias(f"__np_{c}")]
    filled = base.select("*", *cols)
    out = []
    for c in columns:
        pv, pp, nv, np_ = (F.col(f"__{t}_{c}") for t in ("pv", "pp", "nv", "np"))
        between = pv + (nv - pv) * (F.col("__pos") - pp) / (np_ - pp)
        out.append(F.when(F.col(c).isNotNull(), F.col(c))
                   .when(pv.isNotNull() & nv.isNotNull(), between)
                   .otherwise(F.coalesce(pv, nv)).alias(c))
    return filled.select(key, ts, *passthrough, *out)


def fill_from_past(df: DataFrame, columns: Sequence[str], key: str = "station_id", ts: str = "datetime",
                   passthrough: Sequence[str] = ()) -> DataFrame:
    """Each null takes the latest earlier non-null value of its series; nulls before the first value stay.

    No value depends on a later row, so features of a row are the same
    whether or not its future is already in the table.
    """
    known = series_window(key, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(key, ts, *passthrough, *[F.last(c, ignorenulls=True).over(known).alias(c) for c in columns])


def indicator_name(column: Column, category: Column) -> Column:
    """``column_value`` lower-cased, with space, comma, dot and hyphen as ``_``."""
    return F.concat(column, F.lit("_"), F.regexp_replace(F.lower(category), "[ ,.\\-]", "_"))


def indicator_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-null categories per column with their indicator names.

    ``collides`` marks categories whose indicator another category of the same
    column also yields; ``position`` is the code-point rank within the column.
    The vocabulary is small (distinct categories), so its windows are cheap.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("category")) for c in columns])))
    counts = pairs.where(F.col("category").isNotNull()).groupBy("column", "category").agg(
        F.count(F.lit(1)).alias("n_rows"))
    named = counts.select("column", "category", indicator_name(F.col("column"), F.col("category")).alias("indicator"),
                          "n_rows")
    return named.select(
        "column", "category", "indicator", "n_rows",
        (F.count(F.lit(1)).over(Window.partitionBy("column", "indicator")) > 1).alias("collides"),
        (F.row_number().over(Window.partitionBy("column").orderBy("category")) - 1).cast("int").alias("position"))


def one_hot(vocabulary: list[tuple[str, str, str]]) -> list[Column]:
    """0/1 indicator columns from (column, category, indicator) triples; unseen values give 0.

    Categories that differ only in case or punctuation yield one indicator, set for all of them.
    """
    categories: dict[tuple[str, str], list[str]] = {}
    for c, v, name in vocabulary:
        categories.setdefault((c, name), []).append(v)
    return [F.coalesce(F.col(c).isin(values), F.lit(False)).cast("double").alias(name)
            for (c, name), values in categories.items()]
