"""Explanations of forecast days: month baselines, analogue days, heuristic
drivers, waterfalls and labels.

Forecast rows are few per series (one per horizon); history rows are many.
Every lookup is an equi-join on the series key (and calendar month where the
semantics allow), so each forecast day only meets its own series' rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions.rounding import round_even

# Heuristic driver weights: departure of the latest value from its baseline,
# in the drivers' display order (temperature first, then humidity, solar
# radiation, cloud cover and wind speed).
DRIVER_WEIGHTS = [("temp_lag1", "temp", 0.6), ("humidity", "humidity", -0.03),
                  ("solarradiation", "solarradiation", 0.01), ("cloudcover", "cloudcover", -0.02),
                  ("windspeed", "windspeed", -0.02)]
FORECAST_DELTA_WEIGHT = 0.4


def month_means(df: DataFrame, columns: Sequence[str], key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """Per series and month 1..12, the mean of each column over that calendar
    month, or over the whole series when the month has no rows."""
    by_month = df.groupBy(key, F.month(ts).alias("month")).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.avg(c).alias(c) for c in columns])
    by_series = (df.groupBy(key).agg(*[F.avg(c).alias(c) for c in columns])
                 .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12)))))
    joined = by_series.alias("s").join(by_month.alias("m"), [key, "month"], "left")
    fallback = F.col("m.__rows").isNull()
    return joined.select(key, F.col("month").cast("int").alias("month"), fallback.alias("fallback"),
                         *[F.when(fallback, F.col(f"s.{c}")).otherwise(F.col(f"m.{c}")).alias(c) for c in columns])


def analogue_days(forecast: DataFrame, history: DataFrame, reference: DataFrame, k: int = 2,
                  key: str = "station_id", ts: str = "datetime") -> DataFrame:
    """The ``k`` most similar past days per forecast day.

    Candidates are the series' rows with a temperature in the forecast day's
    calendar month, or all its rows when that month has none.  The two cases
    are separate equi-joins (on series and month, or on series alone), and
    the top ``k`` per forecast day is a ``row_number`` filter, planned as a
    WindowGroupLimit.
    """
    cand = history.where(F.col("temp").isNotNull()).select(
        key, F.col(ts).alias("date"), F.month(ts).alias("month"), "temp", "humidity", "cloudcover")
    months = cand.select(key, "month").distinct().withColumn("__has", F.lit(True))
    fc = (forecast.select(key, "horizon", "temp_avg", F.month("target_date").alias("month"))
          .join(reference.select(key, F.col("humidity").alias("ref_humidity"), F.col("cloudcover").alias("ref_cloud")),
                key, "left")
          .join(months, [key, "month"], "left"))
    in_month = fc.where(F.col("__has").isNotNull()).join(cand, [key, "month"])
    fallback = fc.where(F.col("__has").isNull()).drop("month").join(cand.drop("month"), key)
    cols = [key, "horizon", "temp_avg", "ref_humidity", "ref_cloud", "date", "temp", "humidity", "cloudcover"]
    pairs = in_month.select(*cols).unionByName(fallback.select(*cols))

    def term(w: float, a: Column, b: Column) -> Column:
        return F.coalesce(F.lit(w) * F.abs(a - b), F.lit(0.0))

    score = (term(6.0, F.col("temp"), F.col("temp_avg")) + term(0.3, F.col("humidity"), F.col("ref_humidity"))
             + term(0.2, F.col("cloudcover"), F.col("ref_cloud")))
    scored = pairs.withColumn("score", score)
    w = Window.partitionBy(key, "horizon").orderBy("score", "date")
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(key, F.col("horizon").cast("int"), F.col("rank").cast("int"), "date", "temp", "score",
                         round_even(F.lit(100.0) - F.least(F.col("score"), F.lit(100.0)), 0).cast("int").alias("similarity"))


def driver_rows(forecast: DataFrame, recent: DataFrame, means: DataFrame, key: str = "station_id") -> DataFrame:
    """Heuristic drivers of each forecast day, positions 0..4, plus ``forecast_delta`` at 5.

    ``recent`` holds per series ``temp_mean_7`` (the base) and ``latest_<col>``;
    ``means`` holds month baselines from :func:`month_means`.
    """
    fc = (forecast.select(key, "horizon", "temp_avg", F.month("target_date").alias("month"))
          .join(recent, key, "left").join(means, [key, "month"], "left"))
    base = F.col("temp_mean_7")
    structs = []
    for pos, (name, col, weight) in enumerate(DRIVER_WEIGHTS):
        baseline = F.coalesce(base, F.col(col)) if col == "temp" else F.col(col)
        actual = F.coalesce(F.col(f"latest_{col}"), baseline)
        structs.append(F.struct(F.lit(pos).alias("position"), F.lit(name).alias("driver"), actual.alias("actual"),
                                baseline.alias("baseline"), F.lit(weight).alias("weight")))
    structs.append(F.struct(F.lit(len(DRIVER_WEIGHTS)).alias("position"), F.lit("forecast_delta").alias("driver"),
                            F.col("temp_avg").alias("actual"), base.alias("baseline"),
                            F.lit(FORECAST_DELTA_WEIGHT).alias("weight")))
    long = fc.select(key, "horizon", F.inline(F.array(*structs)))
    long = long.where((F.col("driver") == "forecast_delta") | F.col("actual").isNotNull() | F.col("baseline").isNotNull())
    diff = F.col("actual") - F.col("baseline")
    impact = F.when(F.col("driver") == "forecast_delta",
                    F.when(F.col("baseline").isNull(), F.lit(0.0)).otherwise(F.col("weight") * diff)
                    ).otherwise(F.col("weight") * diff)
    pct = F.when(F.col("baseline") == 0, F.lit(None).cast("double")).otherwise(F.lit(100.0) * diff / F.col("baseline"))
    return long.select(key, F.col("horizon").cast("int"), F.col("position").cast("int"), "driver", "actual",
                       "baseline", impact.alias("impact"), pct.alias("vs_average_pct"))


def waterfall(drivers: DataFrame, key: str = "station_id") -> DataFrame:
    """Drivers as warming or cooling steps, then the final change from base to forecast."""
    steps = drivers.where(F.col("driver") != "forecast_delta").select(
        key, "horizon", "position", "driver",
        F.when(F.col("impact") >= 0, F.lit("warming")).otherwise(F.lit("cooling")).alias("kind"), "impact")
    is_delta = F.col("driver") == "forecast_delta"
    totals = drivers.groupBy(key, "horizon").agg(
        F.sum(F.when(~is_delta, F.col("impact"))).alias("__sum"),
        F.max(F.when(is_delta, F.col("actual"))).alias("__avg"),
        F.max(F.when(is_delta, F.col("baseline"))).alias("__base"))
    final = totals.select(key, "horizon", F.lit(99).alias("position"), F.lit("final").alias("driver"),
                          F.lit("final").alias("kind"),
                          F.when(F.col("__base").isNull(), F.col("__sum"))
                          .otherwise(F.col("__avg") - F.col("__base")).alias("impact"))
    return steps.unionByName(final)


def top_drivers(drivers: DataFrame, k: int = 3, always: str = "humidity", key: str = "station_id") -> DataFrame:
    """The ``k`` largest absolute impacts per forecast day, plus ``always`` if present."""
    d = drivers.where(F.col("driver") != "forecast_delta")
    w = Window.partitionBy(key, "horizon").orderBy(F.abs(F.col("impact")).desc_nulls_last(), F.col("position"))
    ranked = d.withColumn("__rank", F.row_number().over(w))
    chosen = ranked.where((F.col("__rank") <= k) | (F.col("driver") == always))
    return chosen.select(key, "horizon", "position", "driver", "impact",
                         ((F.col("driver") == always) & (F.col("__rank") > k)).alias("always_shown"))


def ordinal_suffix(day: Column) -> Column:
    last = day % 10
    return (F.when((day % 100 >= 11) & (day % 100 <= 13), F.lit("th"))
            .when(last == 1, F.lit("st")).when(last == 2, F.lit("nd")).when(last == 3, F.lit("rd"))
            .otherwise(F.lit("th")))


def day_labels(target_date: Column, temp_avg: Column) -> list[Column]:
    """English labels of a forecast day: weekday, short and long dates, and an ordinal label."""
    day = F.dayofmonth(target_date)
    head = F.concat(F.date_format(target_date, "EEEE"), F.lit(", "), F.date_format(target_date, "MMM"), F.lit(" "),
                    day.cast("string"), ordinal_suffix(day))
    temp = F.concat(F.lit(" ("), F.format_string("%.1f", temp_avg), F.lit("°C)"))
    return [F.date_format(target_date, "EEE").alias("day"), F.date_format(target_date, "MMM dd").alias("short_date"),
            F.date_format(target_date, "MMMM dd, yyyy").alias("long_date"),
            F.when(temp_avg.isNull(), head).otherwise(F.concat(head, temp)).alias("day_label")]


def percent_label(pct: Column) -> Column:
    """Signed percent with one decimal; negative zero shows as +0.0; a dash for null."""
    r = round_even(pct, 1) + F.lit(0.0)
    text = F.when(r >= 0, F.concat(F.lit("+"), F.format_string("%.1f", r))).otherwise(F.format_string("%.1f", r))
    return F.when(pct.isNull(), F.lit("—")).otherwise(F.concat(text, F.lit("%")))
