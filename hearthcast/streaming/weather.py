"""Streaming updates to the county climate tables that handle late and duplicate weather data.

Neither stream has a watermark, because late readings must never be dropped. State size is bounded
by the key space instead: one year of hours per county, and one running aggregate per EPW file.
"""

from pyspark.sql import DataFrame, SparkSession

from hearthcast.operators import weather
from hearthcast.operators.sizing import broadcast_if_small
from hearthcast.operators.weather import COUNTY_CLIMATE_COLUMNS, FUTURE_CLIMATE_KEY
from hearthcast.plans.inputs import Inputs
from hearthcast.plans.weather import upsert_file_climates
from hearthcast.sources.built import BuiltTables
from hearthcast.streaming.runner import StreamOptions, read_file_stream, run_batches


def follow_current_weather(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert each county's climate as its hourly readings arrive, deduplicating the readings by hour."""
    readings_df = read_file_stream(spark, stream_dir, "weather_hours", options)
    climate_df = weather.current_climate(
        readings_df, broadcast_if_small(Inputs(spark, data_dir).counties, "counties")
    )
    table = BuiltTables(spark, output_dir).live_climate
    checkpoint_dir = f"{output_dir}/progress/current_weather"
    run_batches(
        climate_df,
        lambda batch_df, _: table.replace(batch_df),
        checkpoint_dir,
        "update",
        options,
    )
    return table.read()


def follow_future_weather(
    spark: SparkSession,
    data_dir: str,
    stream_dir: str,
    output_dir: str,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Upsert the climate from the latest EPW file per county and period. Lines may arrive out of order."""
    lines_df = read_file_stream(spark, stream_dir, "epw_lines", options)
    file_climates_df = weather.aggregate_climate_by_file(
        lines_df, broadcast_if_small(Inputs(spark, data_dir).counties, "counties")
    )
    table = BuiltTables(spark, output_dir).future_climate
    checkpoint_dir = f"{output_dir}/progress/future_weather"
    run_batches(
        file_climates_df,
        lambda batch_df, _: upsert_file_climates(table, batch_df),
        checkpoint_dir,
        "update",
        options,
    )
    return (
        table.read()
        .filter(weather.has_hours())
        .select(*FUTURE_CLIMATE_KEY, "file_path", *COUNTY_CLIMATE_COLUMNS)
    )
