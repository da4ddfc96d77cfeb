"""Column roles of the weather tables.

The daily and hourly observation tables follow the provider's field names.
These lists are the one place where the library names weather columns; the
operators take them as defaults so other series can reuse the same code.
"""

from __future__ import annotations

STATION = "station_id"
DAY = "datetime"

# The DOUBLE measures of the stored daily table, in stored order
# (latitude and longitude are locations, not measures).
DAILY_MEASURES = [
    "tempmax", "tempmin", "temp", "feelslikemax", "feelslikemin", "feelslike", "dew",
    "humidity", "precip", "precipprob", "precipcover", "windgust", "windspeed",
    "windspeedmax", "windspeedmean", "windspeedmin", "winddir", "pressure", "cloudcover",
    "visibility", "solarradiation", "solarenergy", "uvindex", "severerisk", "moonphase",
]

# Descriptive location and text columns dropped by the standard cleaning.
DESCRIPTIVE_COLUMNS = ["description", "name", "address", "resolvedAddress", "latitude", "longitude", "source"]

# The stored daily table, in stored order.
DAILY_COLUMNS = [
    "station_id", "datetime", "name", "address", "resolvedAddress", "latitude", "longitude",
    "tempmax", "tempmin", "temp", "feelslikemax", "feelslikemin", "feelslike", "dew", "humidity",
    "precip", "precipprob", "precipcover", "preciptype", "windgust", "windspeed", "windspeedmax",
    "windspeedmean", "windspeedmin", "winddir", "pressure", "cloudcover", "visibility",
    "solarradiation", "solarenergy", "uvindex", "severerisk", "sunrise", "sunset", "moonphase",
    "conditions", "description", "icon", "source", "loaded_at",
]

# Measures reported per hour, in stored order.
HOURLY_MEASURES = [
    "temp", "feelslike", "dew", "humidity", "precip", "precipprob", "windgust", "windspeed",
    "winddir", "pressure", "cloudcover", "visibility", "solarradiation", "solarenergy",
    "uvindex", "severerisk",
]

# The 19 daily covariates that get lag, difference and trailing-window features;
# ``sealevelpressure`` is the stored ``pressure`` and ``daylighthour`` is derived.
COVARIATES = [
    "tempmax", "tempmin", "feelslike", "dew", "humidity", "precip", "precipprob", "precipcover",
    "windgust", "windspeed", "windspeedmean", "windspeedmin", "winddir", "sealevelpressure",
    "cloudcover", "solarradiation", "solarenergy", "uvindex", "daylighthour",
]

# Lags and trailing windows of the target and of the covariates.
TEMP_LAGS = [1, 2, 3, 5, 7]
TEMP_WINDOWS = [3, 7, 14, 21, 30]
COVARIATE_LAGS = [1, 3, 5]
COVARIATE_WINDOWS = [3, 7, 21]

HORIZONS = [1, 2, 3, 4, 5]

# Columns a forecast model reads from the daily history: the target and the
# measures the quality gates require.
REQUIRED_QUALITY_COLUMNS = ["temp", "tempmax", "tempmin", "humidity"]
REQUIRED_TRIGGER_COLUMNS = ["temp", "tempmax", "tempmin"]
DRIFT_COLUMNS = ["temp", "tempmax", "tempmin", "humidity", "precip"]
