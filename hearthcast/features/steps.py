"""Fit and persist feature steps: each input's code mapping and each feature's training range."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, lit, struct, when

from hearthcast.features.encoders import (
    BINARY,
    NULL_ORDINAL,
    ORDINAL,
    Encoding,
    select_encodings,
    fit_codes,
    tally,
)
from hearthcast.frames import input_columns, numeric_columns, string_array
from hearthcast.functions.climate import WEATHER_FEATURES
from hearthcast.functions.text import quoted
from hearthcast.operators.column_plan import ColumnPlan
from hearthcast.operators.homes import is_training
from hearthcast.operators.sizing import (
    MAX_INLINE_VALUES,
    collect_settings,
    get_max_group_size,
)
from hearthcast.session import run_concurrently
from hearthcast.sources.storage import (
    read_text,
    new_scratch_path,
    write_table,
    write_text,
)

NUMERIC = "number"
STEPS_FILE = "features.json"
CODEBOOK_FOLDER = "long_code_lists"
CODEBOOK_SCHEMA = "model string, source string, value_text string, code double"
DEFAULT_MODEL_KEY = ""


def get_source_name(encoder: str, column: str) -> str:
    """Return the key that identifies an (encoder, column) pair."""
    return f"{encoder}:{column}"


@dataclass(frozen=True)
class CodeMapping:
    """A column's value-to-code mapping. Large mappings are ``stored`` as a table and joined; ``codes`` is then empty."""

    codes: dict[str, float]
    unseen: float
    null: float
    stored: bool = False


@dataclass(frozen=True)
class Feature:
    """A feature (a code or one ``bit`` of it) with its training min, max and mean; None if no values were observed."""

    name: str
    encoder: str
    column: str
    bit: int | None
    low: float | None
    high: float | None
    mean: float | None

    @property
    def source(self) -> str:
        return get_source_name(self.encoder, self.column)

    @property
    def span(self) -> float:
        return 1.0 if self.low == self.high else self.high - self.low

    @property
    def scaled_mean(self) -> float:
        return 0.0 if self.low is None else (self.mean - self.low) / self.span

    @property
    def dropped(self) -> bool:
        return self.encoder != NUMERIC and self.low == self.high


@dataclass(frozen=True)
class FeatureSteps:
    """Encoding and scaling parameters fitted on one model's training data."""

    model: str
    n_train: int
    all_features: tuple[Feature, ...]
    code_lists: dict[str, CodeMapping]
    book_path: str | None = None

    @property
    def features(self) -> list[Feature]:
        """The model's features in order, excluding encoded features that were constant in training."""
        return [feature for feature in self.all_features if not feature.dropped]

    def book(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(CODEBOOK_SCHEMA)
            .parquet(self.book_path)
            .filter(F.col("model") == self.model)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        if self.book_path:
            write_table(self.book(spark), f"{path}/{CODEBOOK_FOLDER}")
        metadata = asdict(self) | {"book_path": self.book_path and CODEBOOK_FOLDER}
        write_text(spark, f"{path}/{STEPS_FILE}", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSteps":
        metadata = json.loads(read_text(spark, f"{path}/{STEPS_FILE}"))
        return cls(
            metadata["model"],
            metadata["n_train"],
            tuple(Feature(**feature) for feature in metadata["all_features"]),
            {
                source: CodeMapping(**mapping)
                for source, mapping in metadata["code_lists"].items()
            },
            metadata["book_path"] and f"{path}/{metadata['book_path']}",
        )


def fit_steps(homes: DataFrame, plan: ColumnPlan) -> FeatureSteps:
    """Fit feature steps on the "train" subset of prepared homes. Weather columns become features if present."""
    return fit_steps_per_model(
        homes.withColumn("model", lit(DEFAULT_MODEL_KEY)), plan
    ).get(DEFAULT_MODEL_KEY, _build_unfitted_steps(homes))


def fit_scaling(homes: DataFrame) -> FeatureSteps:
    """Like ``fit_steps``, but for numeric inputs only."""
    train_df = homes.filter(is_training()).withColumn("model", lit(DEFAULT_MODEL_KEY))
    return _fit_numeric_features(train_df).get(
        DEFAULT_MODEL_KEY, _build_unfitted_steps(homes)
    )


def fit_steps_per_model(homes: DataFrame, plan: ColumnPlan) -> dict[str, FeatureSteps]:
    """Fit feature steps for each value of the ``model`` column, using two scans in total."""
    train_df = homes.filter(is_training())
    encodings = [
        encoding
        for encoding in select_encodings(plan, homes)
        if encoding.column != "in_county"
    ]
    numeric_steps, (summaries, codebook_path) = run_concurrently(
        homes.sparkSession,
        lambda: _fit_numeric_features(train_df),
        lambda: _fit_encoders(train_df, encodings),
    )

    def with_encoders(steps: FeatureSteps) -> FeatureSteps:
        model_summaries = [
            (encoding, summaries[steps.model, position])
            for position, encoding in enumerate(encodings)
        ]
        encoded = (
            feature
            for e, summary in model_summaries
            for feature in _build_encoded_features(e, summary)
        )
        mappings = {
            get_source_name(e.encoder, e.column): _build_code_mapping(e, row)
            for e, row in model_summaries
        }
        model_codebook_path = (
            codebook_path
            if any(mapping.stored for mapping in mappings.values())
            else None
        )
        return FeatureSteps(
            steps.model,
            steps.n_train,
            (*encoded, *steps.all_features),
            mappings,
            model_codebook_path,
        )

    return {
        model: with_encoders(numeric_steps[model]) for model in sorted(numeric_steps)
    }


def _fit_numeric_features(train_df: DataFrame) -> dict[str, FeatureSteps]:
    names = _numeric_input_columns(train_df)
    stats_sql = ", ".join(
        f"array(double(min({col})), double(max({col})), avg({col}))"
        for col in map(quoted, names)
    )
    stats_df = train_df.groupBy("model").agg(
        count("*"), expr(f"array({stats_sql})").alias("ranges")
    )
    return {
        model: FeatureSteps(
            model,
            n,
            tuple(
                Feature(name, NUMERIC, name, None, *s) for name, s in zip(names, stats)
            ),
            {},
        )
        for model, n, stats in collect_settings(stats_df, "the list of models")
    }


def _build_unfitted_steps(homes: DataFrame) -> FeatureSteps:
    features = (
        Feature(name, NUMERIC, name, None, None, None, None)
        for name in _numeric_input_columns(homes)
    )
    return FeatureSteps(DEFAULT_MODEL_KEY, 0, tuple(features), {})


def _numeric_input_columns(homes: DataFrame) -> list[str]:
    numeric_cols = set(numeric_columns(homes))
    return [
        name
        for name in (*input_columns(homes), *WEATHER_FEATURES)
        if name in numeric_cols
    ]


def _fit_encoders(
    train_df: DataFrame, encodings: list[Encoding]
) -> tuple[dict[tuple[str, int], Row], str | None]:
    """Return a summary per model and column with small mappings inlined, and the codebook path for any large ones."""
    counts_df = tally(train_df, encodings)
    max_cardinality = get_max_group_size(counts_df, ["model", "position"])
    codebook_df = fit_codes(counts_df, encodings, max_cardinality)
    is_inline = F.col("n_values") <= MAX_INLINE_VALUES
    bits = range(max_cardinality.bit_length())
    bit_means_sql = ", ".join(
        f"sum(n * getbit(try_cast(code AS bigint), {bit})) / sum(n)" for bit in bits
    )
    summary_df = codebook_df.groupBy(
        "model", "position", "n_values", "width", "unseen"
    ).agg(
        collect_list(
            when(is_inline | F.col("value_text").isNull(), struct("value_text", "code"))
        ).alias("codes"),
        F.min("code").alias("low"),
        F.max("code").alias("high"),
        (F.sum(F.col("code") * F.col("n")) / F.sum("n")).alias("mean"),
        expr(f"array({bit_means_sql})").alias("bit_means"),
    )
    codebook_path = None
    if max_cardinality > MAX_INLINE_VALUES:
        codebook_path = new_scratch_path(train_df.sparkSession, CODEBOOK_FOLDER)
        source = string_array(get_source_name(e.encoder, e.column) for e in encodings)[
            F.col("position")
        ].alias("source")
        write_table(
            codebook_df.filter(~is_inline).select(
                "model", source, "value_text", "code"
            ),
            codebook_path,
        )
    return {
        (row.model, row.position): row
        for row in collect_settings(summary_df, "the fitted encoders")
    }, codebook_path


def _build_code_mapping(encoding: Encoding, summary: Row) -> CodeMapping:
    if encoding.encoder == ORDINAL:
        return CodeMapping(encoding.ordinals, summary.unseen, NULL_ORDINAL)
    codes = dict(summary.codes)
    null_code = codes.pop(None, summary.unseen)
    return CodeMapping(
        dict(sorted(codes.items())),
        summary.unseen,
        null_code,
        stored=summary.n_values > MAX_INLINE_VALUES,
    )


def _build_encoded_features(encoding: Encoding, summary: Row) -> list[Feature]:
    column = encoding.column
    if encoding.encoder != BINARY:
        return [
            Feature(
                column,
                encoding.encoder,
                column,
                None,
                summary.low,
                summary.high,
                summary.mean,
            )
        ]
    bit_means = list(enumerate(summary.bit_means[: summary.width]))
    return [
        Feature(
            f"{column}_{digit}",
            BINARY,
            column,
            bit,
            float(mean == 1),
            float(mean > 0),
            mean,
        )
        for digit, (bit, mean) in enumerate(reversed(bit_means))
    ]
