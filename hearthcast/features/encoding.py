"""Apply fitted feature steps to prepared homes.

Each home is first converted to ``codes``, a compact array shared by all models: the vocabulary index of
each categorical input, followed by the numeric inputs. Each model's features are derived from ``codes`` by
table lookups and arithmetic, so strings are compared once per home regardless of the number of models.
"""

import json
from collections.abc import Sequence
from itertools import accumulate, chain, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat

from hearthcast.features.steps import NUMERIC, Feature, FeatureSteps, get_source_name
from hearthcast.frames import array_of, with_split_codegen, union_all
from hearthcast.functions.text import quoted, sql_text

WORD_POSITIONS_COL = "word_places"


class _FeatureSpec(NamedTuple):
    """Specification for computing a feature from ``codes``.

    The first non-null of these is used: ``codes[direct]`` (or one ``bit`` of it), min-max scaled; the pre-scaled
    lookup value ``table[codes[word]]``; ``fill``.
    """

    direct: int | None = None
    bit: int | None = None
    low: float | None = None
    span: float | None = None
    fill: float | None = None
    word: int | None = None
    table: tuple[float | None, ...] = ()


class FeatureEncoder:
    """Apply the fitted steps of one or more models, each identified by its index ``model_no``."""

    def __init__(self, steps: Sequence[FeatureSteps]):
        self.steps = list(steps)
        model_features = [
            (fitted, feature) for fitted in steps for feature in fitted.features
        ]
        vocabularies, stored_sources = {}, {}
        for fitted, feature in model_features:
            if feature.encoder != NUMERIC:
                mapping = fitted.code_lists[feature.source]
                vocabularies.setdefault(feature.column, set()).update(mapping.codes)
                if mapping.stored:
                    stored_sources[feature.source] = feature.column
        self._words = {column: sorted(vocab) for column, vocab in vocabularies.items()}
        self._numbers = list(
            dict.fromkeys(f.column for _, f in model_features if f.encoder == NUMERIC)
        )
        self._stored = stored_sources
        input_keys = [
            *self._words,
            *(get_source_name(NUMERIC, column) for column in self._numbers),
            *stored_sources,
        ]
        self._position = {key: position for position, key in enumerate(input_keys)}

    def with_word_places(self, homes: DataFrame) -> DataFrame:
        """Add vocabulary indices for categorical inputs: 0 for null, 1 for unseen, then known values in sorted order.

        ``with_codes`` calls this if needed. Call it earlier if the rows are about to be replicated.
        """
        exprs = (
            f"array_position({_array_literal_sql(vocab, 'string')}, string({_column_or_null_sql(homes, column)})) + 1D"
            for column, vocab in self._words.items()
        )
        return homes.withColumn(
            WORD_POSITIONS_COL,
            with_split_codegen(
                array_of(map("coalesce({}, 0D)".format, exprs), "double")
            ),
        )

    def with_codes(self, homes: DataFrame, model_no: str = "0") -> DataFrame:
        """Add the ``codes`` column. Only mappings too large to inline require a join, which uses ``model_no``."""
        if WORD_POSITIONS_COL not in homes.columns:
            homes = self.with_word_places(homes)
        exprs = [
            f"double({_column_or_null_sql(homes, column)})" for column in self._numbers
        ]
        temp_cols = []
        for source, column in self._stored.items():
            model_col, value_col, code_col = (
                f"_{part}_{self._position[source]}"
                for part in ("number", "text", "code")
            )
            condition = F.expr(
                f"{model_col} = {model_no} AND {value_col} = string({_column_or_null_sql(homes, column)})"
            )
            homes = homes.join(
                self._stored_codes(homes.sparkSession, source).toDF(
                    model_col, value_col, code_col
                ),
                condition,
                "left",
            )
            exprs.append(code_col)
            temp_cols += [model_col, value_col, code_col]
        return homes.withColumn(
            "codes", concat(WORD_POSITIONS_COL, array_of(exprs, "double"))
        ).drop(*temp_cols)

    def _stored_codes(self, spark: SparkSession, source: str) -> DataFrame:
        return union_all(
            fitted.book(spark)
            .filter(col("source") == source)
            .selectExpr(f"{index} AS number", "value_text", "code")
            for index, fitted in enumerate(self.steps)
            if source in fitted.code_lists and fitted.code_lists[source].stored
        )

    def _recipe(
        self, fitted: FeatureSteps, feature: Feature, fill_nulls: bool
    ) -> _FeatureSpec:
        fill_value = feature.scaled_mean if fill_nulls else None
        spec = _FeatureSpec(
            self._position.get(feature.source),
            feature.bit,
            feature.low,
            feature.span,
            fill_value,
        )
        if feature.encoder == NUMERIC:
            return spec
        mapping = fitted.code_lists[feature.source]
        vocab_codes = (
            mapping.codes.get(category, mapping.unseen)
            for category in self._words[feature.column]
        )
        lookup_table = tuple(
            _scale_code(feature, code)
            for code in (mapping.null, mapping.unseen, *vocab_codes)
        )
        return spec._replace(word=self._position[feature.column], table=lookup_table)

    def scaled(
        self, fill_nulls: bool, model_no: str = "0", among: Sequence[int] = ()
    ) -> Column:
        """Build the scaled feature array from ``codes`` for the model selected by the SQL expression ``model_no``.

        The array is empty where ``model_no`` is null. With ``fill_nulls``, nulls are imputed with the training mean.
        Each element is one compiled expression with all models' specs inlined as constants, so the query plan doesn't
        grow with the number of models. Values shared by all models need no per-row lookup, so if ``model_no`` can only
        select some of the models, pass their indices as ``among``.
        """
        steps = [
            fitted if not among or i in among else self.steps[among[0]]
            for i, fitted in enumerate(self.steps)
        ]
        specs = [
            [self._recipe(fitted, feature, fill_nulls) for feature in fitted.features]
            for fitted in steps
        ]
        specs_by_position = zip_longest(*specs, fillvalue=_FeatureSpec())
        features = array_of(
            (_feature_sql(model_specs, model_no) for model_specs in specs_by_position),
            "double",
        )
        n_features = F.expr(
            f"coalesce(get({_array_literal_sql(list(map(len, specs)), 'int')}, {model_no}), 0)"
        )
        return with_split_codegen(F.slice(features, 1, n_features))


def _scale_code(feature: Feature, code: float | None) -> float | None:
    if code is None or feature.low is None:
        return None
    return (
        (code if feature.bit is None else int(code) >> feature.bit & 1) - feature.low
    ) / feature.span


def _feature_sql(model_specs: Sequence[_FeatureSpec], model_no: str) -> str:
    """Build SQL that evaluates the selected model's feature spec, omitting branches that no spec uses."""

    def lookup_sql(values: Sequence, element_type: str) -> str:
        return f"get({_array_literal_sql(values, element_type)}, {model_no if len(set(values)) > 1 else 0})"

    direct_positions, bits, mins, spans, fill_values, category_positions, tables = zip(
        *model_specs
    )
    branches = []
    if set(direct_positions) != {None}:
        expr = f"get(codes, {lookup_sql(direct_positions, 'int')})"
        if any(
            position is not None and bit is not None
            for position, bit in zip(direct_positions, bits)
        ):
            expr = f"if({lookup_sql(bits, 'int')} IS NULL, {expr}, getbit(bigint({expr}), {lookup_sql(bits, 'int')}))"
        branches.append(
            f"({expr} - {lookup_sql(mins, 'double')}) / {lookup_sql(spans, 'double')}"
        )
    if any(tables):
        unique_tables = list(dict.fromkeys(tables))
        offsets = dict(
            zip(unique_tables, accumulate(map(len, unique_tables), initial=0))
        )
        offset_sql = lookup_sql([offsets[table] for table in tables], "int")
        entries_sql = _array_literal_sql(list(chain(*unique_tables)), "double")
        branches.append(
            f"get({entries_sql}, {offset_sql} + int(get(codes, {lookup_sql(category_positions, 'int')})))"
        )
    return f"coalesce({', '.join(branches)}, {lookup_sql(fill_values, 'double')})"


def _array_literal_sql(values: Sequence, element_type: str) -> str:
    """Build SQL for a constant array that is a single query plan node regardless of its length."""
    return f"from_json({sql_text(json.dumps(values))}, 'array<{element_type}>')"


def _column_or_null_sql(homes: DataFrame, column: str) -> str:
    return quoted(column) if column in homes.columns else "NULL"
