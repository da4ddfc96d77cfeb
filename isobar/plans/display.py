"""Display indices over current daily rows and the condition texts of both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions import indices as I
from isobar.plans.common import CURRENT_DAILY_SQL, current_daily_rows_of
from isobar.sources import tables

BAND_OUTPUTS = [("uv_level", "uvindex"), ("humidity_level", "humidity"), ("precip_level", "precipprob"),
                ("wind_level", "windspeed"), ("cloud_level", "cloudcover"), ("visibility_level", "visibility"),
                ("risk_level", "severerisk"), ("temp_level", "temp")]

COMFORT_SQL = """CASE WHEN temp IS NULL OR humidity IS NULL THEN 55 ELSE CAST(floor(least(greatest(
    90 - 3.5 * abs(temp - 27) - CASE WHEN humidity > 55 THEN 0.8 * (humidity - 55) ELSE 0.4 * (55 - humidity) END,
    0), 100) + 0.5) AS INTEGER) END"""


def comfort_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comfort 0..100 and its band per current daily row, from temp and humidity."""
    cur = current_daily_rows_of(spark, data_dir, columns=["temp", "humidity"])
    score = I.comfort_score(F.col("temp"), F.col("humidity"))
    return cur.select("station_id", "datetime", score.alias("comfort"),
                      I.comfort_label(F.col("temp"), F.col("humidity"), score).alias("label"))


COMFORT_SCORE_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}), s AS (SELECT *, {COMFORT_SQL} AS comfort FROM cur)
SELECT station_id, datetime, comfort,
       CASE WHEN temp IS NULL OR humidity IS NULL THEN 'Pending' WHEN comfort >= 75 THEN 'Comfortable'
            WHEN comfort >= 55 THEN 'Manageable' WHEN comfort >= 35 THEN 'Humid and muggy' ELSE 'Oppressive' END AS label
FROM s
"""


def threshold_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band level of each headline measure per current daily row."""
    cur = current_daily_rows_of(spark, data_dir, columns=[m for _, m in BAND_OUTPUTS])
    return cur.select("station_id", "datetime", *[I.band_level(F.col(m), m).alias(o) for o, m in BAND_OUTPUTS])


THRESHOLD_BANDS_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, {", ".join(
    "CAST(" + " + ".join(f"CAST({m} >= {cut} AS INTEGER)" for cut in I.BAND_CUTS[m]) + f" AS INTEGER) AS {o}"
    for o, m in BAND_OUTPUTS)}
FROM cur
"""


def moon_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moon phase name per current daily row with a lunation fraction."""
    cur = current_daily_rows_of(spark, data_dir, columns=["moonphase"]).where(F.col("moonphase").isNotNull())
    return cur.select("station_id", "datetime", "moonphase", I.moon_phase_name(F.col("moonphase")).alias("phase"))


MOON_PHASE_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL})
SELECT station_id, datetime, moonphase,
       CASE WHEN moonphase <= 0.1 OR moonphase >= 0.9 THEN 'New Moon'
            WHEN abs(moonphase - 0.25) <= 0.05 THEN 'First Quarter'
            WHEN abs(moonphase - 0.5) <= 0.05 THEN 'Full Moon'
            WHEN abs(moonphase - 0.75) <= 0.05 THEN 'Last Quarter'
            WHEN moonphase < 0.5 THEN 'Waxing Gibbous' ELSE 'Waning Gibbous' END AS phase
FROM cur WHERE moonphase IS NOT NULL
"""


def advisories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to two daily tips per station-day from UV, comfort and the day's high."""
    cur = current_daily_rows_of(spark, data_dir, columns=["uvindex", "temp", "humidity", "tempmax"])
    comfort = I.comfort_score(F.col("temp"), F.col("humidity"))
    return cur.select("station_id", "datetime",
                      I.advisories(F.col("uvindex"), comfort, F.col("tempmax")).alias("tips"))


ADVISORIES_SQL = f"""
WITH cur AS ({CURRENT_DAILY_SQL}), s AS (SELECT *, {COMFORT_SQL} AS comfort FROM cur)
SELECT station_id, datetime,
       list_filter([CASE WHEN uvindex IS NULL THEN NULL WHEN uvindex >= 8 THEN 'uv_very_high' WHEN uvindex >= 6 THEN 'uv_high'
                         WHEN uvindex >= 3 THEN 'uv_moderate' ELSE 'uv_low' END,
                    CASE WHEN comfort >= 60 THEN 'evening_walk' WHEN tempmax >= 32 THEN 'avoid_heat' ELSE 'hydrate' END],
                   lambda x: x IS NOT NULL) AS tips
FROM s
"""


def classify_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather class, precipitation types and cloud estimate of every distinct conditions text.

    Counting runs as a grouped aggregate over both tables; the texts are few,
    so partial aggregation leaves a handful of rows per task to shuffle.
    """
    texts = (tables.daily_obs(spark, data_dir).select("conditions")
             .unionByName(tables.hourly_obs(spark, data_dir).select("conditions")))
    counts = texts.groupBy("conditions").agg(F.count(F.lit(1)).alias("n_rows"))
    c = F.col("conditions")
    return counts.select("conditions", I.weather_class(c).alias("weather_class"),
                         I.precip_types(c).alias("precip_types"), I.cloud_estimate(c).alias("cloud_estimate"), "n_rows")


CLASSIFY_CONDITIONS_SQL = """
WITH t AS (SELECT conditions FROM daily_obs UNION ALL SELECT conditions FROM hourly_obs),
c AS (SELECT conditions, count(*) AS n_rows, lower(conditions) AS l FROM t GROUP BY conditions),
p AS (SELECT *, list_filter([CASE WHEN l LIKE '%rain%' THEN 'rain' END, CASE WHEN l LIKE '%drizzle%' THEN 'drizzle' END,
                             CASE WHEN l LIKE '%storm%' THEN 'thunderstorm' END, CASE WHEN l LIKE '%hail%' THEN 'hail' END],
                            lambda x: x IS NOT NULL) AS types FROM c)
SELECT conditions,
       CASE WHEN l IS NULL THEN 'cloud' WHEN l LIKE '%thunder%' THEN 'storm' WHEN l LIKE '%rain%' THEN 'rain'
            WHEN l LIKE '%cloud%' THEN 'cloud' WHEN l LIKE '%sun%' OR l LIKE '%clear%' THEN 'clear' ELSE 'cloud' END AS weather_class,
       CASE WHEN l IS NULL OR len(types) = 0 THEN NULL ELSE types END AS precip_types,
       CASE WHEN l IS NULL THEN NULL WHEN l LIKE '%clear%' THEN 20 WHEN l LIKE '%mostly sunny%' THEN 30
            WHEN l LIKE '%partly%' THEN 50 WHEN l LIKE '%cloud%' THEN 70 ELSE 80 END AS cloud_estimate,
       n_rows
FROM p
"""
