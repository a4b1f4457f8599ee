"""Aggregate hourly weather into county climate features for the current and future periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    lit,
    max_by,
    nullif,
    regexp_extract,
    row_number,
    size,
    split,
    struct,
    substring,
    translate,
    when,
)

from hearthcast.domain import PERIODS
from hearthcast.frames import string_array
from hearthcast.functions.climate import WEATHER_FEATURES, climate_aggregates, dew_point
from hearthcast.functions.text import DECIMAL_NUMBER
from hearthcast.operators.sizing import broadcast_if_small

EPW_HEADER_LINES = 8
EPW_NAME_PATTERN = r"([0-9]{7})_([0-9]{4}_[0-9]{4})\.epw\z"

# 1-based field position of each reading in an EPW line.
EPW_FIELDS = {"temp": 7, "dp": 8, "rh": 9, "ghr": 14, "dnr": 15, "dhr": 16, "wind": 22}

COUNTY_CLIMATE_COLUMNS = ("state_code", "county", "hours", *WEATHER_FEATURES)
FUTURE_CLIMATE_KEY = ("gisjoin", "year_range")


def current_climate(hourly_weather: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute current climate features for each county in ``counties`` that has readings.

    Readings are deduplicated by county and hour, so a skewed county is distributed across all tasks.
    ``hourly_weather`` may be a streaming DataFrame.
    """
    readings = hourly_weather.select(
        "gisjoin",
        "date_time",
        col("dry_bulb_c").alias("temp"),
        col("humidity_pct").alias("rh"),
        col("wind_speed_ms").alias("wind"),
        col("ghr_wm2").alias("ghr"),
        col("dnr_wm2").alias("dnr"),
        col("dhr_wm2").alias("dhr"),
    )
    return (
        readings.dropDuplicates(["gisjoin", "date_time"])
        .withColumn("dp", dew_point(col("temp"), col("rh")))
        .groupBy("gisjoin")
        .agg(count("*").alias("hours"), *climate_aggregates())
        .join(counties, "gisjoin")
        .select("gisjoin", *COUNTY_CLIMATE_COLUMNS)
    )


def _parse_file_key() -> dict[str, Column]:
    return {
        "county_code": regexp_extract("file_path", EPW_NAME_PATTERN, 1),
        "year_range": translate(
            regexp_extract("file_path", EPW_NAME_PATTERN, 2), "_", "-"
        ),
    }


def _with_readings(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the seven readings, which are null unless the line is a valid hourly record."""
    last_field = max(EPW_FIELDS.values())
    patterns = (
        DECIMAL_NUMBER if position in EPW_FIELDS.values() else "[^,]*+"
        for position in range(1, last_field + 1)
    )
    status = (
        when(col("line_no") <= EPW_HEADER_LINES, "header")
        .when(col("line_text").rlike(rf"\A{','.join(patterns)}(?:,|\z)"), "ok")
        .when(size("fields") < last_field, "short")
        .otherwise("bad_number")
    )
    readings = {
        name: when(
            col("status") == "ok", get("fields", position - 1).try_cast("double")
        )
        for name, position in EPW_FIELDS.items()
    }
    fields = split("line_text", ",", last_field + 1)
    return (
        lines.withColumn("fields", fields)
        .withColumn("status", status)
        .withColumns(readings)
        .drop("fields")
    )


def parse_epw_hours(lines: DataFrame) -> DataFrame:
    """Parse the data lines of all EPW files, adding ``county_code``, ``year_range``, ``status`` and the readings."""
    data_lines = lines.filter(
        (col("line_no") > EPW_HEADER_LINES) & col("file_path").rlike(EPW_NAME_PATTERN)
    )
    return _with_readings(data_lines.withColumns(_parse_file_key()))


def aggregate_climate_by_file(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute climate features and delivery time per EPW file for ``counties``; ``hours`` may be 0.

    Lines are aggregated by file first, so only one row per file and task is shuffled and each file
    name is parsed once. ``lines`` may be a streaming DataFrame.
    """
    county_code = concat(
        substring("gisjoin", 2, 2), substring("gisjoin", 5, 4), lit("1")
    )
    return (
        _with_readings(lines.filter(col("file_path").endswith(".epw")))
        .groupBy("file_path")
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            count("temp").alias("hours"),
            *climate_aggregates(),
        )
        .withColumns(_parse_file_key())
        .join(counties.withColumn("county_code", county_code), "county_code")
        .select(
            *FUTURE_CLIMATE_KEY, "delivered_at", "file_path", *COUNTY_CLIMATE_COLUMNS
        )
    )


def with_delivery_times(file_climates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Override ``delivered_at`` for each ``file_path`` in ``deliveries``. Only per-file aggregates are joined."""
    delivery_times = deliveries.select(
        "file_path", col("delivered_at").alias("listed_at")
    )
    joined = file_climates.join(delivery_times, "file_path", "left")
    return joined.withColumn(
        "delivered_at", coalesce("listed_at", "delivered_at")
    ).select(*file_climates.columns)


def file_recency_key() -> Column:
    """Return the sort key for files of the same county and period: delivery time, with path as the tiebreaker."""
    return struct("delivered_at", "file_path")


def get_latest_files(file_climates: DataFrame) -> DataFrame:
    """Return the latest file for each county and period, even if it has no valid hourly records."""
    value_cols = [
        name for name in file_climates.columns if name not in FUTURE_CLIMATE_KEY
    ]
    latest_record = max_by(struct(*value_cols), file_recency_key()).alias("newest")
    return (
        file_climates.groupBy(*FUTURE_CLIMATE_KEY)
        .agg(latest_record)
        .select(*FUTURE_CLIMATE_KEY, "newest.*")
    )


def has_hours() -> Column:
    return col("hours") > 0


def future_climate(lines: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute climate features for each county and period from its latest EPW file."""
    return (
        get_latest_files(aggregate_climate_by_file(lines, counties))
        .filter(has_hours())
        .select(*FUTURE_CLIMATE_KEY, *COUNTY_CLIMATE_COLUMNS)
    )


def build_climate_lookup(climate: DataFrame) -> DataFrame:
    """Materialize a current or future climate lookup for ``join_climate``, with a broadcast hint if small."""
    period = ["year_range"] if "year_range" in climate.columns else []
    return broadcast_if_small(
        climate.select(col("gisjoin").alias("in_county"), *period, *WEATHER_FEATURES),
        "climate",
    )


def join_climate(homes: DataFrame, lookup: DataFrame, how: str = "left") -> DataFrame:
    """Join climate features to homes on county, and on ``year_range`` if both sides have it."""
    period = (
        ["year_range"]
        if "year_range" in lookup.columns and "year_range" in homes.columns
        else []
    )
    return homes.join(lookup, ["in_county", *period], how)


def explode_periods(df: DataFrame) -> DataFrame:
    return df.withColumn("year_range", explode(string_array(PERIODS)))


def rank_hottest_counties(
    climate: DataFrame, county_col: str = "gisjoin", limit: int = 500, divisor: int = 6
) -> DataFrame:
    """Return up to ``limit`` hottest counties with ``rank_no``, capped at 1/``divisor`` of counties, rounded up.

    ``climate`` is read twice, so it should be materialized.
    """
    with_temperature = climate.filter(col("avg_temp").isNotNull())
    sort_keys = [F.round("avg_temp", 6).desc(), col(county_col)]
    top_counties = with_temperature.orderBy(*sort_keys).limit(
        min(limit, -(-with_temperature.count() // divisor))
    )
    return top_counties.withColumn(
        "rank_no", row_number().over(Window.orderBy(*sort_keys))
    )


def check_weather_coverage(
    homes: DataFrame, tracts: DataFrame, current: DataFrame, future: DataFrame
) -> DataFrame:
    """Report whether each county with homes is in ``tracts`` and has current weather, and its missing periods."""
    present = lit(True)
    listed_counties = tracts.select(
        col("county_gisjoin").alias("gisjoin"), present.alias("listed")
    ).distinct()
    county_periods = future.groupBy("gisjoin").agg(
        collect_set("year_range").alias("periods")
    )
    missing_periods = array_except(
        string_array(PERIODS), coalesce("periods", string_array([]))
    )
    return (
        homes.filter(col("in_county").isNotNull())
        .groupBy(col("in_county").alias("gisjoin"))
        .agg(count("*").alias("n_homes"))
        .join(listed_counties, "gisjoin", "left")
        .join(
            current.select("gisjoin", present.alias("has_current")), "gisjoin", "left"
        )
        .join(county_periods, "gisjoin", "left")
        .withColumn(
            "missing_periods", nullif(array_join(missing_periods, "|"), lit(""))
        )
        .fillna(False, ["listed", "has_current"])
        .drop("periods")
    )
