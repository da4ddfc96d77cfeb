"""Schema-driven cleaning: canonical column names and date-range presets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Alternative names of measures, in priority order: the first present alias
# fills the canonical column when the canonical column is absent.
COLUMN_ALIASES = {
    "tempmin": ["temp_min"], "tempmax": ["temp_max"], "windspeed": ["wind_speed", "wind"],
    "solarradiation": ["solar_radiation"], "cloudcover": ["cloud"], "sealevelpressure": ["pressure"],
}


def canonical_columns(df: DataFrame, aliases: dict = COLUMN_ALIASES) -> DataFrame:
    """Trim column names and add each absent canonical column from its first present alias."""
    trimmed = df.toDF(*[c.strip() for c in df.columns])
    present = set(trimmed.columns)
    adds = {}
    for canon, names in aliases.items():
        if canon in present:
            continue
        for n in names:
            if n in present:
                adds[canon] = F.col(n)
                break
    return trimmed.withColumns(adds) if adds else trimmed


PRESETS = ("last_30_days", "last_90_days", "year_to_date")


def preset_range(end: Column, preset: str) -> tuple[Column, Column]:
    """Inclusive (start, end) of a named range ending at ``end``."""
    if preset == "last_30_days":
        return F.date_sub(end, 29), end
    if preset == "last_90_days":
        return F.date_sub(end, 89), end
    if preset == "year_to_date":
        return F.trunc(end, "year"), end
    raise ValueError(f"preset must be one of {PRESETS}, not {preset!r}")
