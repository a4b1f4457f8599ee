"""Data profiling and audit jobs for the simulated homes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    size,
    struct,
    transform_values,
)

from hearthcast.domain import NEW_RELEASE, OLD_RELEASE
from hearthcast.frames import input_columns, result_columns
from hearthcast.functions.climate import WEATHER_FEATURES
from hearthcast.functions.text import quoted, sql_text
from hearthcast.operators import homes, profiling, weather
from hearthcast.plans.inputs import Inputs
from hearthcast.session import run_concurrently
from hearthcast.sources.storage import materialize, resolve_output_folder, write_table
from hearthcast.sources.text_files import json_object, write_csv, write_json_document

TYPICAL_HOME_FILE = "typical_home.json"


def _load_prepared_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return homes.prepare(inputs.baseline(), inputs.plan)


def data_dictionary_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a data dictionary of each model input's type and observed values, as CSV and as one JSON object."""
    output = resolve_output_folder(spark, output_dir)
    dictionary = materialize(
        profiling.data_dictionary(_load_prepared_baseline(spark, data_dir)),
        "dictionary",
    )
    flattened = dictionary.select(
        "column_name",
        "column_type",
        array_join("values", "|").alias("enumerations"),
        size("values").cast("bigint").alias("num_enumerations"),
        "has_null",
    )
    document = json_object("column_name", struct("column_type", "values", "has_null"))
    run_concurrently(
        spark,
        lambda: write_csv(flattened, f"{output}/data_dictionary.csv"),
        lambda: write_json_document(
            dictionary, document, f"{output}/data_dictionary.json"
        ),
    )
    return flattened


def store_typical_home(prepared: DataFrame, output_dir: str) -> str:
    """Write the typical home's values and types as one JSON document and return ``output_dir``."""
    values = transform_values(
        json_object("column_name", struct("mode_value", "mean_value")),
        lambda _, stats: coalesce(
            stats.mode_value.cast("variant"), stats.mean_value.cast("variant")
        ),
    )
    document = struct(
        values.alias("values"), json_object("column_name", "column_type").alias("types")
    )
    write_json_document(
        profiling.typical_home(prepared), document, f"{output_dir}/{TYPICAL_HOME_FILE}"
    )
    return output_dir


def load_typical_home(spark: SparkSession, output_dir: str) -> DataFrame:
    """Load the saved typical home as a single row, with categories as strings and means as doubles."""
    schema = "values map<string, string>, types map<string, string>"
    document = spark.read.schema(schema).json(f"{output_dir}/{TYPICAL_HOME_FILE}")
    spark_types = {profiling.NUMBER_TYPE: "double", profiling.TEXT_TYPE: "string"}
    return document.selectExpr(
        *(
            f"CAST(values[{sql_text(name)}] AS {spark_types[column_type]}) AS {quoted(name)}"
            for name, column_type in sorted(
                document.select("types").first().types.items()
            )
        )
    )


def typical_home_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the mode or mean of each model input as one JSON document, then reload and profile it."""
    output = store_typical_home(
        _load_prepared_baseline(spark, data_dir),
        resolve_output_folder(spark, output_dir),
    )
    return profiling.typical_home(load_typical_home(spark, output))


def column_plan_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the column plan with the values observed in the baseline homes and write it as CSV."""
    inputs = Inputs(spark, data_dir)
    path = f"{resolve_output_folder(spark, output_dir)}/column_plan.csv"
    # Materialize first, because the write may overwrite the file the plan is read from.
    refreshed = materialize(
        profiling.refresh_plan(inputs["column_plan"], inputs.baseline()), "column-plan"
    )
    write_csv(refreshed, path)
    return refreshed.select(
        "field_name",
        "keep_for_model",
        "actual_enumerations",
        "num_enumerations",
        "n_added",
        "n_removed",
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-measure summary statistics for each input and result column in the newer release."""
    df = Inputs(spark, data_dir).homes()
    return profiling.profile_columns(
        df, [*input_columns(df), *result_columns(df)], "measure_code"
    )


def category_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a stable codebook for the string inputs and write the label-encoded baseline homes."""
    output = resolve_output_folder(spark, output_dir)
    baseline = Inputs(spark, data_dir).baseline()
    codebook = write_table(profiling.code_book(baseline), f"{output}/code_book")
    write_table(profiling.apply_code_book(baseline, codebook), f"{output}/coded_homes")
    return codebook


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the model inputs after preparation and the climate join, by climate group (cold or hot)."""
    inputs = Inputs(spark, data_dir)
    prepared = homes.prepare(inputs.baseline(), inputs.plan).withColumn(
        "subset", lit("cold")
    )
    split_homes = homes.hold_out_counties(prepared, inputs.hot_counties)
    joined = weather.join_climate(split_homes, inputs.current_lookup).withColumnRenamed(
        "subset", "climate_group"
    )
    return profiling.count_nulls(
        joined, [*input_columns(prepared), *WEATHER_FEATURES], "climate_group"
    )


def release_column_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input columns the releases share and which columns kept by the plan are missing from either."""
    inputs = Inputs(spark, data_dir)
    return profiling.compare_columns(
        inputs["column_plan"], inputs.homes(OLD_RELEASE), inputs.homes(NEW_RELEASE)
    )


def release_parity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that both releases have the same columns and values after harmonisation and preparation."""
    inputs = Inputs(spark, data_dir)
    old_prepared = homes.prepare_release(
        inputs.homes(OLD_RELEASE), OLD_RELEASE, inputs.plan
    )
    return profiling.compare_releases(
        old_prepared, homes.prepare(inputs.homes(NEW_RELEASE), inputs.plan)
    )
