"""Jobs that build county climate features and join them to homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when

from hearthcast.frames import union_releases
from hearthcast.functions.climate import WEATHER_FEATURES
from hearthcast.operators import weather
from hearthcast.operators.sizing import broadcast_if_small
from hearthcast.operators.weather import (
    COUNTY_CLIMATE_COLUMNS,
    EPW_FIELDS,
    FUTURE_CLIMATE_KEY,
)
from hearthcast.plans.inputs import Inputs
from hearthcast.sources.built import BuiltTables, building, updating
from hearthcast.sources.raw_files import read_epw_files, read_weather_csv
from hearthcast.sources.storage import materialize, resolve_output_folder, write_table
from hearthcast.sources.stores import PartitionedTable


def append_missing_counties(
    hours: DataFrame, counties: DataFrame, output_dir: str
) -> DataFrame:
    """Append the current climate for counties missing from the output, and return the full table.

    Each run with new data appends one part and tags its rows with ``run_no``. Counties that are already
    processed are filtered out before the hourly readings are shuffled.
    """
    table = BuiltTables(hours.sparkSession, output_dir).current_climate
    run_no = (table.last_part() or 0) + 1
    if run_no > 1:
        county_runs = (
            counties.join(table.read(), "gisjoin", "left")
            .select("gisjoin", "run_no")
            .fillna(0)
        )
        hours = hours.join(
            broadcast_if_small(county_runs, "progress").filter(col("run_no") == 0),
            "gisjoin",
            "left_semi",
        )
    if run_no == 1 or not hours.isEmpty():
        table.append(
            run_no,
            weather.current_climate(hours, counties).withColumn("run_no", lit(run_no)),
        )
    return table.read()


def build_current_climate(
    spark: SparkSession, data_dir: str, weather_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the current county climate from hourly CSV files. A rerun computes only the missing counties."""
    hours = read_weather_csv(spark, weather_dir)
    counties = Inputs(spark, data_dir).counties
    output_folder = resolve_output_folder(spark, output_dir)
    with building(BuiltTables(spark, output_folder).current_climate):
        return append_missing_counties(hours, counties, output_folder).drop("run_no")


def build_future_climate(
    spark: SparkSession,
    data_dir: str,
    epw_dir: str,
    output_dir: str | None = None,
    deliveries: str | None = None,
) -> DataFrame:
    """Build the climate of each county and period from EPW files, overwriting the matching partitions.

    ``deliveries`` is an optional path to a Parquet table of ``file_path`` and ``delivered_at``, which overrides
    the modification times of the files it lists.
    """
    file_climates = weather.aggregate_climate_by_file(
        read_epw_files(spark, epw_dir), Inputs(spark, data_dir).counties
    )
    if deliveries:
        file_climates = weather.with_delivery_times(
            file_climates, spark.read.parquet(deliveries)
        )
    table = BuiltTables(spark, resolve_output_folder(spark, output_dir)).future_climate
    with building(table):
        table.replace(weather.get_latest_files(file_climates))
    return (
        table.read()
        .filter(weather.has_hours())
        .select(*FUTURE_CLIMATE_KEY, *COUNTY_CLIMATE_COLUMNS)
    )


def upsert_file_climates(
    table: PartitionedTable, file_climates: DataFrame
) -> DataFrame:
    """Upsert the climate of files that are newer than the stored version, or that now have more hours.

    Returns the changed keys with their ``outcome``: "replaced" or "inserted".
    """
    version = struct(weather.file_recency_key().alias("recency"), "hours")
    stored_versions = table.read().select(*FUTURE_CLIMATE_KEY, version.alias("stored"))
    changes = materialize(
        weather.get_latest_files(file_climates)
        .join(stored_versions, list(FUTURE_CLIMATE_KEY), "left")
        .filter(col("stored").isNull() | (version > col("stored")))
        .withColumn(
            "outcome", when(col("stored.hours") > 0, "replaced").otherwise("inserted")
        ),
        "changed-climate",
    )
    with updating(table):
        table.replace(changes)
    return changes.select(*FUTURE_CLIMATE_KEY, "outcome")


def upsert_delivery(
    epw_lines: DataFrame, counties: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert a delivery of complete EPW files into the stored climate, without rereading earlier deliveries.

    Returns the stored climate with each row's ``outcome``: "kept", "replaced" or "inserted".
    """
    table = BuiltTables(epw_lines.sparkSession, output_dir).future_climate
    changes = upsert_file_climates(
        table, weather.aggregate_climate_by_file(epw_lines, counties)
    )
    return (
        table.read()
        .filter(weather.has_hours())
        .join(changes, list(FUTURE_CLIMATE_KEY), "left")
        .fillna({"outcome": "kept"})
        .select(*FUTURE_CLIMATE_KEY, "file_path", "outcome", *COUNTY_CLIMATE_COLUMNS)
    )


def merge_future_climate(
    spark: SparkSession, data_dir: str, epw_dir: str, output_dir: str
) -> DataFrame:
    """Merge a folder of newly delivered or reissued EPW files into the stored future climate."""
    return upsert_delivery(
        read_epw_files(spark, epw_dir), Inputs(spark, data_dir).counties, output_dir
    )


def weather_future_hours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse EPW lines into a typed table partitioned by period, and quarantine invalid lines with their raw text.

    Both outputs are partitions of a single write, so the lines are parsed only once.
    """
    is_valid = col("status") == "ok"
    hours = weather.parse_epw_hours(Inputs(spark, data_dir)["epw_lines"]).select(
        *("file_path", "line_no", "county_code", "year_range", "status", *EPW_FIELDS),
        when(~is_valid, col("line_text")).alias("line_text"),
        when(is_valid, "readings").otherwise("quarantine").alias("table"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/future_hours"
    return write_table(hours, path, ("table", "year_range")).drop("table", "line_text")


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which counties with homes lack current or future weather, to catch gaps before a model job runs."""
    inputs = Inputs(spark, data_dir)
    return weather.check_weather_coverage(
        inputs.baseline(),
        inputs["tract_lookup"],
        inputs.current_climate,
        inputs.future_climate,
    )


def hottest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hottest counties, which form the holdout set for the extrapolation study."""
    temperatures = Inputs(spark, data_dir).current_climate.select(
        "gisjoin", "state_code", "avg_temp"
    )
    return weather.rank_hottest_counties(materialize(temperatures, "climate")).select(
        "gisjoin", "rank_no", "state_code", "avg_temp"
    )


def homes_current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the current county climate to every simulated home, as in training."""
    inputs = Inputs(spark, data_dir)
    homes = weather.join_climate(
        union_releases(inputs.homes_by_release()), inputs.current_lookup
    )
    return homes.select("release_code", "bldg_id", "measure_code", *WEATHER_FEATURES)


def homes_future_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each period's county climate to every baseline home, as in scoring."""
    inputs = Inputs(spark, data_dir)
    homes = weather.join_climate(
        weather.explode_periods(inputs.baseline()), inputs.future_lookup
    )
    return homes.select("bldg_id", "year_range", *WEATHER_FEATURES)
