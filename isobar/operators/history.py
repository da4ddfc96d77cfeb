"""Historical analytics over current daily rows: rollups, runs, profiles.

Every operator groups by the series key.  Per-series windows are only used
where row order matters (runs, trailing windows); a daily series is bounded by
its calendar span, so one series always fits a task.  Plain aggregates use
partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAINS = {"month": ("month", "yyyy-MM"), "year": ("year", "yyyy")}


def filter_range(df: DataFrame, ts: str = "datetime", start=None, end=None) -> DataFrame:
    """Inclusive optional bounds on the time column; pushed down to the scan."""
    if start is not None:
        df = df.where(F.col(ts) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(ts) <= F.lit(end).cast("date"))
    return df


def rollup(df: DataFrame, grain: str, key: str = "station_id", ts: str = "datetime",
           mean_cols: Sequence[str] = ("temp", "cloudcover", "solarradiation", "humidity", "windspeed")) -> DataFrame:
    """Per series and calendar month or year: first date, extremes and means."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be 'month' or 'year', not {grain!r}")
    unit, fmt = GRAINS[grain]
    label = F.date_format(F.trunc(F.col(ts), unit), fmt)
    return (df.groupBy(F.col(key), label.alias("label"))
            .agg(F.min(ts).alias("first_date"), F.count(F.lit(1)).alias("n_days"),
                 F.min("tempmin").alias("tempmin_min"), F.max("tempmax").alias("tempmax_max"),
                 *[F.avg(c).alias(f"{c}_mean") for c in mean_cols]))


def run_spans(df: DataFrame, value: str = "tempmax", threshold: float = 35.0, min_rows: int = 5,
              key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Maximal runs of consecutive rows with ``value > threshold`` (gaps and islands).

    A null or a value at or below the threshold ends a run; a missing date does
    not.  The run id is the running count of non-qualifying rows, so rows of
    one run share it.  The grouping reuses the per-series partitioning of the
    window, so no extra shuffle is planned.
    """
    hot = F.coalesce(F.col(value) > F.lit(threshold), F.lit(False))
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (df.select(key, ts, value, hot.alias("__hot"))
            .withColumn("__run", F.sum(F.when(F.col("__hot"), 0).otherwise(1)).over(w))
            .where("__hot"))
    return (runs.groupBy(key, "__run")
            .agg(F.min(ts).alias("start_date"), F.max(ts).alias("end_date"),
                 F.count(F.lit(1)).alias("n_rows"), F.max(value).alias("peak"))
            .where(F.col("n_rows") >= min_rows)
            .drop("__run"))


def run_groups(df: DataFrame, value: str = "tempmax", threshold: float = 35.0, key: str = "station_id",
               ts: str = "datetime", extra: Sequence[Column] = ()) -> DataFrame:
    """Rows grouped per series into run groups: a group is one non-qualifying
    row followed by the qualifying rows after it, so ``__hot_rows`` is the
    length of a run.  ``extra`` aggregates are computed per group too.

    The grouping keys extend the window's series partitioning, so Spark
    plans no shuffle between the window and the aggregate.
    """
    hot = F.coalesce(F.col(value) > F.lit(threshold), F.lit(False))
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = df.withColumn("__hot", hot).withColumn("__run", F.sum(F.when(hot, 0).otherwise(1)).over(w))
    return runs.groupBy(key, "__run").agg(F.sum(F.col("__hot").cast("long")).alias("__hot_rows"), *extra)


def run_counts(df: DataFrame, value: str = "tempmax", threshold: float = 35.0, min_rows: int = 5,
               key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Number of runs per series, 0 for series without any.

    Every series has at least one run group, so zeros need no join.
    """
    groups = run_groups(df, value, threshold, key, ts)
    return groups.groupBy(key).agg(
        F.count(F.when(F.col("__hot_rows") >= min_rows, F.lit(1))).alias("heatwaves"))


def summary_with_runs(df: DataFrame, value: str = "tempmax", threshold: float = 35.0, min_rows: int = 5,
                      key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Row count, mean temp, peak high, lowest low and the number of runs, in one pass.

    Per run group the partial sums are aggregated, then combined per series:
    the window, both aggregates and the result share one series partitioning.
    """
    groups = run_groups(df, value, threshold, key, ts, extra=[
        F.count(F.lit(1)).alias("__n"), F.sum("temp").alias("__sum"), F.count("temp").alias("__cnt"),
        F.max("tempmax").alias("__max"), F.min("tempmin").alias("__min")])
    return groups.groupBy(key).agg(
        F.sum("__n").alias("n_rows"), (F.sum("__sum") / F.sum("__cnt")).alias("temp_mean"),
        F.max("__max").alias("tempmax_max"), F.min("__min").alias("tempmin_min"),
        F.count(F.when(F.col("__hot_rows") >= min_rows, F.lit(1))).alias("heatwaves"))


def pairwise_regression(df: DataFrame, measures: Sequence[str], key: str = "station_id") -> DataFrame:
    """OLS line y = slope*x + intercept for every ordered pair of measures.

    One wide aggregate per series computes every pair at once, then the pairs
    are unpivoted; ``regr_*`` skip incomplete pairs and return null for fewer
    than two pairs or a constant x.
    """
    pairs = [(x, y) for x in measures for y in measures if x != y]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        aggs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"),
                             F.expr(f"regr_count(`{y}`, `{x}`)").alias("n"),
                             F.expr(f"regr_slope(`{y}`, `{x}`)").alias("slope"),
                             F.expr(f"regr_intercept(`{y}`, `{x}`)").alias("intercept")).alias(f"p{i}"))
    wide = df.groupBy(key).agg(*aggs)
    return wide.select(key, F.inline(F.array(*[F.col(f"p{i}") for i in range(len(pairs))])))


def trailing_stats(df: DataFrame, key: str = "station_id", ts: str = "datetime",
                   latest: Sequence[str] = ()) -> DataFrame:
    """Statistics of the last 7, 14 and 60 rows per series, and the values of
    the ``latest`` columns in the last row (as ``latest_<col>``).

    ``row_number() <= 60`` plans a WindowGroupLimit with a partial limit before
    the exchange, so at most 60 rows per series and map partition are shuffled.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc())
    recent = df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= 60)

    def last(n: int, c: str) -> Column:
        return F.when(F.col("__rn") <= n, F.col(c))

    return recent.groupBy(key).agg(
        F.max(ts).alias("last_date"),
        F.avg(last(7, "temp")).alias("temp_mean_7"),
        F.stddev_samp(last(14, "temp")).alias("temp_std_14"),
        F.avg(last(14, "humidity")).alias("humidity_mean_14"),
        F.avg(last(60, "humidity")).alias("humidity_mean_60"),
        *[F.max(last(1, c)).alias(f"latest_{c}") for c in latest])


def _quartiles(c: Column, exact: bool, accuracy: int) -> Column:
    qs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    if exact:
        return F.percentile(c, qs)
    return F.percentile_approx(c, qs, accuracy)


def describe(df: DataFrame, columns: Sequence[str], key: str = "station_id",
             exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per series and column.

    Rows are unpivoted to (series, column, value) and aggregated per
    (series, column).  Exact quartiles need every value of a group, so the
    wide rows are shuffled once by series and the aggregate then runs without
    a second exchange (a group is bounded by a series' length).  Approximate
    quartiles keep fixed-size sketches (rank error ``1/accuracy``) that are
    merged map-side before the shuffle.
    """
    source = df.repartition(key) if exact else df
    long = source.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("__v")) for c in columns])))
    v = F.col("__v")
    out = long.groupBy(key, "column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("min"),
        _quartiles(v, exact, accuracy).alias("q"), F.max(v).alias("max"))
    return out.select(key, "column", "count", "mean", "std", "min",
                      F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"), "max")


def missing_pct_map(columns: Sequence[str]) -> Column:
    """Map from column to percent null, keeping only columns with a null."""
    names = F.array(*[F.lit(c) for c in columns])
    values = F.array(*[(F.lit(100.0) * F.sum(F.col(c).isNull().cast("long")) / F.count(F.lit(1))) for c in columns])
    return F.map_filter(F.map_from_arrays(names, values), lambda k, v: v > 0)


def distribution_profile(df: DataFrame, columns: Sequence[str], key: str = "station_id",
                         ts: str = "datetime", stat_cols: Sequence[str] = ("temp", "tempmax", "tempmin")) -> DataFrame:
    stats = []
    for c in stat_cols:
        stats += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std"),
                  F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    out = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min(ts).alias("first_date"), F.max(ts).alias("last_date"),
        missing_pct_map(columns).alias("missing_pct"), *stats)
    return out.select(key, "n_rows", "first_date", "last_date",
                      F.datediff("last_date", "first_date").alias("span_days"), "missing_pct",
                      *[s for c in stat_cols for s in (f"{c}_mean", f"{c}_std", f"{c}_min", f"{c}_max")])


def month_climatology(df: DataFrame, value: str = "temp", key: str = "station_id", ts: str = "datetime",
                      exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Per series and calendar month 1..12: n, min, p25, mean, p75, max of ``value``.

    A month without rows falls back to the whole series.  Month and series
    statistics come from two aggregates over the same input (Spark reuses the
    shared exchange); the 12 months per series are generated, not joined from
    a calendar table.
    """
    qs = F.array(F.lit(0.25), F.lit(0.75))
    pct = F.percentile(F.col(value), qs) if exact else F.percentile_approx(F.col(value), qs, accuracy)

    def stats() -> list[Column]:
        return [F.count(value).alias("n"), F.min(value).alias("min"), pct.alias("q"),
                F.avg(value).alias("mean"), F.max(value).alias("max")]

    by_month = df.groupBy(key, F.month(ts).alias("month")).agg(*stats())
    by_series = (df.groupBy(key).agg(*stats())
                 .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    m = by_month.alias("m")
    s = by_series.alias("s")
    joined = s.join(m, [key, "month"], "left")
    fallback = F.col("m.n").isNull()

    def pick(c: str) -> Column:
        return F.when(fallback, F.col(f"s.{c}")).otherwise(F.col(f"m.{c}"))

    return joined.select(
        F.col(key), F.col("month").cast("int").alias("month"), fallback.alias("fallback"),
        pick("n").alias("n"), pick("min").alias("min"), pick("q")[0].alias("p25"),
        pick("mean").alias("mean"), pick("q")[1].alias("p75"), pick("max").alias("max"))


def missing_runs(known: DataFrame, key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Maximal runs of calendar days between a series' known days that are not known themselves.

    Each known day is compared with the one before it, so no calendar is built.
    """
    days = known.where(F.col(ts).isNotNull()).select(key, ts).distinct()
    before = F.lag(ts).over(Window.partitionBy(key).orderBy(ts))
    gaps = days.withColumn("before", before).where(F.date_diff(ts, "before") > 1)
    return gaps.select(key, F.date_add("before", 1).alias("start_date"), F.date_sub(ts, 1).alias("end_date"),
                       (F.date_diff(ts, "before") - 1).alias("n_days"))
