"""Raw simulation results: CSV or Parquet files in ``results/<release>/<measure>/``, with dotted column names.

Columns and their order vary by file. CSV files are read line by line, so a large one is split over many
tasks, and each line is joined to the header of its file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
)

from hearthcast.domain import (
    NEW_RELEASE,
    NEW_RELEASE_FIELDS,
    OLD_DUCTS_FIELD,
    OLD_RELEASE,
    column_of,
)
from hearthcast.frames import array_of, string_array
from hearthcast.functions.text import decimal_number, quoted
from hearthcast.operators.sizing import broadcast_if_small
from hearthcast.sources.raw_files import relative_file_path
from hearthcast.sources.storage import glob_paths

# Home attribute fields common to both releases.
_SHARED_FIELDS = tuple(f"in.{name}" for name in """
        bedrooms climate_zone clothes_dryer clothes_washer cooking_range county county_and_puma geometry_attic_type
        geometry_building_number_units_mf geometry_building_number_units_sfa geometry_building_type
        geometry_floor_area geometry_stories heating_fuel hvac_cooling_type hvac_heating_efficiency hvac_heating_type
        income infiltration insulation_ceiling insulation_wall lighting occupants orientation overhangs
        pv_orientation refrigerator state tenure usage_level vintage water_heater_fuel windows
    """.split())
_FIELDS = sorted((*_SHARED_FIELDS, *NEW_RELEASE_FIELDS, OLD_DUCTS_FIELD))
_EXCLUDED_FIELDS_BY_RELEASE = {
    OLD_RELEASE: NEW_RELEASE_FIELDS,
    NEW_RELEASE: (OLD_DUCTS_FIELD,),
}

# Maps raw simulation output fields to the models' label columns.
RESULT_COLUMNS = {
    "out.electricity.total.energy_consumption.kwh": "out_electricity_kwh",
    "out.site_energy.total.energy_consumption.kwh": "out_site_energy_kwh",
    "out.electricity.total.energy_consumption.kwh.savings": "out_electricity_kwh_savings",
    "out.site_energy.total.energy_consumption.kwh.savings": "out_site_energy_kwh_savings",
}
_HEADERS = ["bldg_id", *_FIELDS, *RESULT_COLUMNS]

_PATH_PATTERN = r"\Aresults/([^/]+)/([^/]+)/[^/]+\z"
_CSV_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'


def get_excluded_columns(release: str) -> list[str]:
    """Return the home columns that exist only in the other release."""
    return [column_of(field) for field in _EXCLUDED_FIELDS_BY_RELEASE.get(release, ())]


def read_result_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each CSV or Parquet record with its release, measure, ``origin`` (file and position) and typed home columns.

    Invalid records have a rejection ``reason`` and keep their raw ``line_text``.
    """
    records = _read_csv_records(spark, folder)
    if glob_paths(spark, f"{folder}/results/*/*/*.parquet"):
        records = records.unionByName(
            _read_parquet_records(spark, folder), allowMissingColumns=True
        )

    raw_values = {
        header: get("values", position) for position, header in enumerate(_HEADERS)
    }
    has_invalid_label = exists(
        array(*map(raw_values.get, RESULT_COLUMNS)),
        lambda label: label.isNotNull()
        & ~(F.abs(decimal_number(label)) < float("inf")).eqNullSafe(True),
    )
    reason = coalesce(
        "reason",
        when(
            ~raw_values["bldg_id"].rlike(r"\A[0-9]{1,18}\z").eqNullSafe(True), "bad_id"
        )
        .when(raw_values["in.state"].isNull(), "no_state")
        .when(has_invalid_label, "bad_label"),
    )
    return records.withColumn("reason", reason).select(
        regexp_extract("file_path", _PATH_PATTERN, 1).alias("release_code"),
        regexp_extract("file_path", _PATH_PATTERN, 2).alias("measure_code"),
        raw_values["bldg_id"].try_cast("bigint").alias("bldg_id"),
        *(raw_values[field].alias(column_of(field)) for field in _FIELDS),
        *(
            raw_values[header].try_cast("double").alias(name)
            for header, name in RESULT_COLUMNS.items()
        ),
        struct("file_path", "block", "serial").alias("origin"),
        "reason",
        when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
    )


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into cells, preserving quotes. Returns null if a quote is unclosed."""
    prefixed_line = concat(lit(","), line)
    return when(
        prefixed_line.rlike(rf"\A(?:,{_CSV_CELL_PATTERN})*+\z"),
        regexp_extract_all(prefixed_line, lit(f",({_CSV_CELL_PATTERN})")),
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = replace(
        regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"', "$1"), lit('""'), lit('"')
    )
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unquoted)
        .otherwise(cell)
    )


def _read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    lines = lines.select(
        col("_metadata.file_path").alias("file"),
        relative_file_path(spark, folder).alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    # A task reads each block from its start, so IDs follow line order within a block, even on task retries.
    row_id = monotonically_increasing_id()
    column_indices = transform(
        string_array(_HEADERS),
        lambda header: array_position("names", header).cast("int") - 1,
    )
    headers = (
        lines.filter(col("block") == 0)
        .withColumn("serial", row_id)
        .groupBy("file", "file_path")
        .agg(min_by("line_text", "serial").alias("header"))
        .filter(col("file_path").rlike(_PATH_PATTERN))
        .withColumn("names", transform(_split_csv_line(col("header")), _unquote_cell))
        .select(
            "file",
            "file_path",
            "header",
            array_size("names").alias("n_cells"),
            column_indices.alias("places"),
        )
    )
    reason = when(col("cells").isNull(), "unclosed_quote").when(
        ~array_size("cells").eqNullSafe(col("n_cells")), "cell_count"
    )
    return (
        lines.drop("file_path")
        .withColumn("serial", row_id)
        .join(broadcast_if_small(headers, "result-headers"), "file")
        .filter(col("line_text") != col("header"))
        .withColumn("cells", _split_csv_line(col("line_text")))
        .withColumn(
            "values",
            transform("places", lambda index: _unquote_cell(get("cells", index))),
        )
        .select(
            "file_path",
            "block",
            "serial",
            "line_text",
            "values",
            reason.alias("reason"),
        )
    )


def _read_parquet_records(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/results/*/*/*.parquet", mergeSchema=True)
    value_exprs = (
        f"nullif(string({quoted(header)}), '')" if header in df.columns else "NULL"
        for header in _HEADERS
    )
    return df.select(
        relative_file_path(spark, folder).alias("file_path"),
        col("_metadata.row_index").alias("serial"),
        to_json(struct(*map(quoted, df.columns))).alias("line_text"),
        array_of(value_exprs, "string").alias("values"),
    ).filter(col("file_path").rlike(_PATH_PATTERN))
