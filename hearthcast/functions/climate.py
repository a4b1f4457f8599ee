"""Aggregate expressions that compute the 17 climate features from hourly readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log, try_divide

from hearthcast.functions.numbers import clip_at_zero

DEGREE_DAY_BASE_C = 18.3

# Coefficients of the Magnus formula, from Bolton (1980).
MAGNUS_SLOPE = 17.67
MAGNUS_OFFSET_C = 243.5

WEATHER_FEATURES = (
    "avg_temp",
    "max_temp",
    "min_temp",
    "hdd",
    "cdd",
    "avg_rh",
    "avg_dp",
    "max_dp",
    "min_dp",
    "avg_wind",
    "max_wind",
    "avg_ghr",
    "max_ghr",
    "avg_dnr",
    "max_dnr",
    "avg_dhr",
    "max_dhr",
)


def dew_point(temp: Column, humidity: Column) -> Column:
    """Compute the dew point in degrees Celsius; null where the formula is undefined, e.g. at zero humidity."""
    gamma = log(humidity / 100) + try_divide(
        MAGNUS_SLOPE * temp, temp + MAGNUS_OFFSET_C
    )
    return try_divide(MAGNUS_OFFSET_C * gamma, MAGNUS_SLOPE - gamma)


def climate_aggregates() -> list[Column]:
    """Build aggregates over the columns ``temp``, ``rh``, ``dp``, ``wind``, ``ghr``, ``dnr`` and ``dhr``.

    All reduce to sum, count, min or max, so they support partial aggregation and constant-size streaming state.
    """
    temp_delta = col("temp") - DEGREE_DAY_BASE_C
    degree_days = {
        "hdd": F.sum(clip_at_zero(-temp_delta)) / 24,
        "cdd": F.sum(clip_at_zero(temp_delta)) / 24,
    }
    agg_functions = {"avg": avg, "max": F.max, "min": F.min}

    def build_aggregate(name: str) -> Column:
        statistic, _, column = name.partition("_")
        return (
            degree_days[name]
            if name in degree_days
            else agg_functions[statistic](column)
        )

    return [build_aggregate(name).alias(name) for name in WEATHER_FEATURES]
