"""Ordinal, binary and target-mean encoders for categorical inputs.

Encoders for all columns and any number of models are fitted from a single aggregation of the training
data. Each task pre-aggregates its rows before the shuffle, so frequent values cause no skew.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    getbit,
    length,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from hearthcast.frames import array_of, cells, map_positions_to_names, string_array
from hearthcast.functions.text import quoted, remap_sql
from hearthcast.operators.column_plan import ColumnPlan
from hearthcast.operators.homes import is_training
from hearthcast.operators.ranking import with_row_number
from hearthcast.operators.sizing import broadcast_if_small
from hearthcast.session import run_concurrently
from hearthcast.sources.storage import materialize

ORDINAL = "ordinal"
BINARY = "binary"
TARGET = "target"
UNMAPPED_ORDINAL, NULL_ORDINAL = -1, -2

# Ordinal mappings for columns derived during preparation; all others are defined in the column plan.
NORTHNESS = {
    "North": 4,
    "Northeast": 3,
    "East": 2,
    "Southeast": 1,
    "South": 0,
    "Southwest": 1,
    "West": 2,
    "Northwest": 3,
    "None": 2,
}
EASTNESS = {
    "North": 2,
    "Northeast": 3,
    "East": 4,
    "Southeast": 3,
    "South": 2,
    "Southwest": 1,
    "West": 0,
    "Northwest": 1,
    "None": 2,
}
BUILT_IN_ORDINALS = {
    "in_duct_leakage": {
        "None": -10,
        "0% Leakage": 0,
        "10% Leakage": 10,
        "20% Leakage": 20,
        "30% Leakage": 30,
    },
    "in_duct_insulation": {"Uninsulated": 0, "R-4": 4, "R-6": 6, "R-8": 8},
    "in_wall_insulation_rating": {
        "Uninsulated": 0,
        "R-7": 7,
        "R-11": 11,
        "R-15": 15,
        "R-19": 19,
    },
    "in_orientation_northness": NORTHNESS,
    "in_orientation_eastness": EASTNESS,
    "in_pv_orientation_northness": NORTHNESS,
    "in_pv_orientation_eastness": EASTNESS,
}
BUILT_IN_BINARY = ("in_wall_type", "in_hvac_heating_efficiency")


@dataclass(frozen=True)
class Encoding:
    """Encoding configuration for one prepared column."""

    column: str
    encoder: str
    ordinals: dict[str, int] = field(default_factory=dict)


def select_encodings(
    plan: ColumnPlan, prepared_df: DataFrame, encoder: str | None = None
) -> list[Encoding]:
    """Return the encodings for the columns in ``prepared_df``, optionally filtered by ``encoder``."""
    ordinals = {
        spec.column: spec.ordinals for spec in plan.encoded_by("Ordinal")
    } | BUILT_IN_ORDINALS
    binary_cols = {spec.column for spec in plan.encoded_by("Binary")}.union(
        BUILT_IN_BINARY
    )
    encodings = [
        *(Encoding(column, BINARY) for column in sorted(binary_cols)),
        *(Encoding(column, ORDINAL, ordinals[column]) for column in sorted(ordinals)),
        *(Encoding(spec.column, TARGET) for spec in plan.encoded_by("CatBoost")),
    ]
    columns = set(prepared_df.columns)
    return [
        encoding
        for encoding in encodings
        if encoding.column in columns and encoder in (None, encoding.encoder)
    ]


def _ordinal_sql(encoding: Encoding, value_sql: str) -> str:
    mapped_sql = remap_sql(f"string({value_sql})", encoding.ordinals)
    return f"if({value_sql} IS NULL, {NULL_ORDINAL}, coalesce({mapped_sql}, {UNMAPPED_ORDINAL}))"


def encode_ordinals(prepared_df: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Return one row per home and ordinal column with its ``code``. The mappings are fixed, so there is no shuffle."""
    codes = array_of(
        (_ordinal_sql(encoding, quoted(encoding.column)) for encoding in encodings),
        "int",
    )
    encoded_df = prepared_df.select(
        "bldg_id", posexplode(codes).alias("position", "code")
    )
    return map_positions_to_names(
        encoded_df, [encoding.column for encoding in encodings]
    )


def tally(train_df: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Aggregate the row count, label sum and minimum ID per ``model``, ``position`` in ``encodings`` and value."""
    counts_df = (
        train_df.select(
            "model",
            "bldg_id",
            "label_kwh",
            cells([encoding.column for encoding in encodings]),
        )
        .groupBy("model", "position", "value_text")
        .agg(
            count("*").alias("n"),
            F.sum("label_kwh").alias("label_sum"),
            F.min("bldg_id").alias("first_id"),
        )
    )
    return materialize(counts_df, "tally")


def _uses_encoder(encoder: str, encodings: list[Encoding]) -> Column:
    return col("position").isin(
        [position for position, e in enumerate(encodings) if e.encoder == encoder]
    )


def column_facts(counts_df: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Compute cardinality (``n_values``), binary ``width`` and the code for ``unseen`` values per model and column."""
    prior = F.sum("label_sum") / F.sum("n")
    unseen_code = (
        when(_uses_encoder(TARGET, encodings), prior)
        .when(_uses_encoder(BINARY, encodings), 0)
        .otherwise(UNMAPPED_ORDINAL)
    )
    return counts_df.groupBy("model", "position").agg(
        count("*").alias("n_values"),
        length(F.bin(count("*"))).alias("width"),
        unseen_code.alias("unseen"),
    )


def fit_codes(
    counts_df: DataFrame, encodings: list[Encoding], max_cardinality: int | None = None
) -> DataFrame:
    """Join the ``tally`` output with its ``column_facts`` and compute each value's ``code``.

    Binary codes start at 1 in order of first appearance. A target code is the value's mean label,
    smoothed toward the global mean with a prior weight of 1; values seen only once get the global mean.
    """
    prior = col("unseen")
    smoothed_mean = when(
        col("n") > 1, (col("label_sum") + prior) / (col("n") + 1)
    ).otherwise(prior)
    code = when(_uses_encoder(TARGET, encodings), smoothed_mean)
    for position, encoding in enumerate(encodings):
        if encoding.encoder == ORDINAL:
            code = code.when(
                expr(f"position = {position}"),
                expr(_ordinal_sql(encoding, "value_text")),
            )

    stats_df = column_facts(counts_df, encodings)
    if any(encoding.encoder == BINARY for encoding in encodings):
        counts_df = with_row_number(
            counts_df, ["model", "position"], "first_id", "appearance", max_cardinality
        )
        code = code.otherwise(col("appearance") + 1)
    return counts_df.join(stats_df, ["model", "position"]).withColumn("code", code)


def count_training_values(homes: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Run ``tally`` for a single model on the "train" subset."""
    return tally(homes.filter(is_training()).withColumn("model", lit("")), encodings)


def encode_with_fitted_codes(homes: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Fit encoders on the training subset and return one row per home and column with its ``code`` and ``width``."""
    counts_df = count_training_values(homes, encodings)
    columns = [encoding.column for encoding in encodings]
    codes_df = (
        fit_codes(counts_df, encodings)
        .select("position", "value_text", "code")
        .toDF("at", "value", "code")
    )
    join_condition = (col("position") == col("at")) & col("value_text").eqNullSafe(
        col("value")
    )
    stats_df, codebook_df = run_concurrently(
        homes.sparkSession,
        lambda: broadcast_if_small(column_facts(counts_df, encodings), "column-facts"),
        lambda: broadcast_if_small(codes_df, "code-book"),
    )
    encoded_df = (
        homes.select("bldg_id", cells(columns))
        .join(stats_df, "position", "left")
        .join(codebook_df, join_condition, "left")
        .select(
            "bldg_id", "position", coalesce("code", "unseen").alias("code"), "width"
        )
    )
    return map_positions_to_names(encoded_df, columns)


def compute_training_ranges(homes: DataFrame, encodings: list[Encoding]) -> DataFrame:
    """Compute each encoded feature's training min and max. Binary-encoded columns yield one feature per bit."""
    is_binary = _uses_encoder(BINARY, encodings)
    bits = sequence(col("width") - 1, lit(0))
    digits = transform(bits, lambda bit: getbit(col("code").cast("bigint"), bit))
    values = when(is_binary, digits.cast("array<double>")).otherwise(array("code"))
    column = string_array(encoding.column for encoding in encodings)[col("position")]
    encoder = string_array(encoding.encoder for encoding in encodings)[col("position")]
    feature = when(is_binary, concat_ws("_", column, "digit")).otherwise(column)
    return (
        fit_codes(count_training_values(homes, encodings), encodings)
        .select("position", posexplode(values).alias("digit", "value"))
        .groupBy(feature.alias("feature"), encoder.alias("encoder"))
        .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"))
        .withColumn("dropped", col("min_value") == col("max_value"))
    )
