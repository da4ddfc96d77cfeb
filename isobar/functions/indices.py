"""Display indices computed from observations, as Column expressions.

Comfort, threshold bands, compass names, moon phases, condition classes, sky
themes, data age and daily tips.  All are plain ``when`` chains over built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isobar.functions.rounding import clamp, level_by_cuts, round_half_up_int

# Inclusive lower cuts of the display bands, lowest first.
BAND_CUTS = {
    "uvindex": [3, 6, 8, 11],
    "humidity": [40, 60, 80],
    "precipprob": [40, 70],
    "windspeed": [10, 25, 40],
    "cloudcover": [35, 60, 80],
    "visibility": [3, 6, 10],
    "severerisk": [40, 60, 80],
    "temp": [26, 29, 32, 35],
}

# The sixteen compass points clockwise from north, short and spelled out.
COMPASS_SHORT = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE",
                 "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
COMPASS_LONG = ["North", "North North East", "North East", "East North East",
                "East", "East South East", "South East", "South South East",
                "South", "South South West", "South West", "West South West",
                "West", "West North West", "North West", "North North West"]


def comfort_score(temp: Column, humidity: Column) -> Column:
    """Comfort 0..100, rounded half up; 55 when either input is null."""
    penalty = F.when(humidity > 55, F.lit(0.8) * (humidity - 55)).otherwise(F.lit(0.4) * (F.lit(55) - humidity))
    raw = F.lit(90.0) - F.lit(3.5) * F.abs(temp - 27) - penalty
    score = round_half_up_int(clamp(raw, 0.0, 100.0)).cast("int")
    return F.when(temp.isNull() | humidity.isNull(), F.lit(55)).otherwise(score)


def comfort_label(temp: Column, humidity: Column, score: Column) -> Column:
    return (F.when(temp.isNull() | humidity.isNull(), F.lit("Pending"))
            .when(score >= 75, F.lit("Comfortable"))
            .when(score >= 55, F.lit("Manageable"))
            .when(score >= 35, F.lit("Humid and muggy"))
            .otherwise(F.lit("Oppressive")))


def band_level(c: Column, measure: str) -> Column:
    return level_by_cuts(c, BAND_CUTS[measure])


def compass_sector(degrees: Column) -> Column:
    return F.pmod(F.floor(degrees / 22.5 + 0.5), F.lit(16)).cast("int")


def compass_short(sector: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in COMPASS_SHORT]), sector + 1)


def compass_long(sector: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in COMPASS_LONG]), sector + 1)


def moon_phase_name(p: Column) -> Column:
    return (F.when((p <= 0.1) | (p >= 0.9), F.lit("New Moon"))
            .when(F.abs(p - 0.25) <= 0.05, F.lit("First Quarter"))
            .when(F.abs(p - 0.5) <= 0.05, F.lit("Full Moon"))
            .when(F.abs(p - 0.75) <= 0.05, F.lit("Last Quarter"))
            .when(p < 0.5, F.lit("Waxing Gibbous"))
            .otherwise(F.lit("Waning Gibbous")))


def weather_class(conditions: Column) -> Column:
    t = F.lower(conditions)
    return (F.when(t.isNull(), F.lit("cloud"))
            .when(t.contains("thunder"), F.lit("storm"))
            .when(t.contains("rain"), F.lit("rain"))
            .when(t.contains("cloud"), F.lit("cloud"))
            .when(t.contains("sun") | t.contains("clear"), F.lit("clear"))
            .otherwise(F.lit("cloud")))


# Keyword found in the text, and the precipitation type it stands for, in output order.
PRECIP_KEYWORDS = [("rain", "rain"), ("drizzle", "drizzle"), ("storm", "thunderstorm"), ("hail", "hail")]


def precip_types(conditions: Column) -> Column:
    t = F.lower(conditions)
    found = F.array_compact(F.array(*[F.when(t.contains(k), F.lit(v)) for k, v in PRECIP_KEYWORDS]))
    return F.when(t.isNull() | (F.size(found) == 0), F.lit(None)).otherwise(found)


def cloud_estimate(conditions: Column) -> Column:
    t = F.lower(conditions)
    return (F.when(t.isNull(), F.lit(None).cast("int"))
            .when(t.contains("clear"), F.lit(20))
            .when(t.contains("mostly sunny"), F.lit(30))
            .when(t.contains("partly"), F.lit(50))
            .when(t.contains("cloud"), F.lit(70))
            .otherwise(F.lit(80)))


def sky_kind(icon: Column, conditions: Column) -> Column:
    d = F.lower(F.concat_ws(" ", F.coalesce(icon, F.lit("")), F.coalesce(conditions, F.lit(""))))

    def has(*words: str) -> Column:
        cond = None
        for w in words:
            cond = d.contains(w) if cond is None else cond | d.contains(w)
        return cond

    return (F.when(has("storm", "thunder"), F.lit("storm"))
            .when(has("rain", "drizzle", "shower"), F.lit("rain"))
            .when(has("cloud", "overcast", "fog"), F.lit("cloud"))
            .when(has("sun", "clear", "fair"), F.lit("clear"))
            .otherwise(F.lit("cloud")))


def is_night(local_ts: Column) -> Column:
    h = F.hour(local_ts)
    return (h >= 19) | (h < 6)


def age_minutes(as_of: Column, last: Column) -> Column:
    millis = F.unix_millis(as_of) - F.unix_millis(last)
    return F.floor(millis / F.lit(60000.0) + 0.5).cast("bigint")


def age_label(minutes: Column) -> Column:
    hours = F.floor(minutes / F.lit(60.0) + 0.5).cast("bigint")
    days = F.floor(hours / F.lit(24.0) + 0.5).cast("bigint")
    return (F.when(minutes <= 1, F.lit("just now"))
            .when(minutes < 60, F.format_string("%d minutes ago", minutes))
            .when(hours < 24, F.format_string("%d %s ago", hours,
                                              F.when(hours == 1, F.lit("hour")).otherwise(F.lit("hours"))))
            .otherwise(F.format_string("%d %s ago", days,
                                       F.when(days == 1, F.lit("day")).otherwise(F.lit("days")))))


def uv_tip(uv: Column) -> Column:
    return (F.when(uv.isNull(), F.lit(None).cast("string"))
            .when(uv >= 8, F.lit("uv_very_high"))
            .when(uv >= 6, F.lit("uv_high"))
            .when(uv >= 3, F.lit("uv_moderate"))
            .otherwise(F.lit("uv_low")))


def comfort_tip(comfort: Column, tempmax: Column) -> Column:
    return (F.when(comfort >= 60, F.lit("evening_walk"))
            .when(tempmax >= 32, F.lit("avoid_heat"))
            .otherwise(F.lit("hydrate")))


def advisories(uv: Column, comfort: Column, tempmax: Column) -> Column:
    return F.slice(F.array_compact(F.array(uv_tip(uv), comfort_tip(comfort, tempmax))), 1, 2)


def precip_chance(humidity_mean: Column) -> Column:
    """Rain chance from mean humidity: floor(min(90, max(5, (H - 60) * 2))), 5 when null."""
    chance = F.floor(F.least(F.lit(90.0), F.greatest(F.lit(5.0), (humidity_mean - 60) * 2))).cast("int")
    return F.when(humidity_mean.isNull(), F.lit(5)).otherwise(chance)


def chance_condition(chance: Column) -> Column:
    return F.when(chance < 40, F.lit("Partly Cloudy")).otherwise(F.lit("Scattered Showers"))


def rain_mm(chance: Column) -> Column:
    return F.floor(F.lit(10.0) * (F.lit(5.0) * chance / 100) + 0.5) / 10


def rain_risk(chance: Column) -> Column:
    return F.least(F.lit(100), F.floor(F.lit(1.2) * chance + 0.5).cast("int"))
