"""Evaluate upgrade rules to determine which homes each measure applies to.

A measure's block lists options, each with an and/or/not statement over ``"Trait|Value"`` leaves. The
statements compile to column expressions, so all homes are evaluated in a single projection.
"""

import json
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline_outer,
    instr,
    lit,
    max_by,
    nullif,
    parse_json,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from hearthcast.domain import BASELINE_NAME, column_of
from hearthcast.frames import array_of
from hearthcast.functions.json_text import is_single_object, parse_tagged, string_values
from hearthcast.functions.text import (
    before,
    field_name,
    field_of_trait,
    concat_sorted_distinct,
    quoted,
    sql_text,
)
from hearthcast.operators.sizing import collect_settings

Statement = str | list | dict | None
MEASURE_KEY_SCHEMA = "struct<measure_id: bigint, measure_code: string>"
UNKNOWN = "CAST(NULL AS boolean)"


def join_measure_blocks(measure_list: DataFrame, upgrade_rules: DataFrame) -> DataFrame:
    """Join each non-baseline measure to its rule block: ``block_no``, ``package_logic`` and ``options``.

    If several blocks match the measure's file and name, the last is used. Each option has ``option_no``,
    ``option_text``, ``logic``, ``costs`` and ``lifetime``. Logic is a JSON string, or null if absent.
    """
    join_keys = ["measure_info_file", "upgrade_name"]
    latest_blocks = upgrade_rules.groupBy(*join_keys).agg(
        F.max("block_no").alias("block_no"),
        max_by("block_json", "block_no").alias("block_json"),
    )

    def extract_logic(variant: Column, path: str) -> Column:
        return nullif(to_json(try_variant_get(variant, path, "variant")), lit("null"))

    def parse_option(entry: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("option_no"),
            try_variant_get(entry, "$.option", "string").alias("option_text"),
            nullif(extract_logic(entry, "$.apply_logic"), lit("[]")).alias("logic"),
            try_variant_get(
                entry, "$.costs", "array<struct<value: double, multiplier: string>>"
            ).alias("costs"),
            try_variant_get(entry, "$.lifetime", "double").alias("lifetime"),
        )

    block_json = col("block_json")
    block = col("block")
    entries = coalesce(try_variant_get(block, "$.options", "array<variant>"), array())
    return (
        measure_list.filter(col("measure_name") != BASELINE_NAME)
        .join(latest_blocks, join_keys, "left")
        .withColumn(
            "block",
            when(
                is_single_object(parse_tagged(block_json)), try_parse_json(block_json)
            ),
        )
        .select(
            "measure_id",
            "release_code",
            "measure_code",
            "measure_name",
            "description",
            "block_no",
            extract_logic(block, "$.package_apply_logic").alias("package_logic"),
            transform(entries, parse_option).alias("options"),
        )
    )


def options_with_logic() -> Column:
    """Filter the ``options`` array from ``join_measure_blocks`` to entries with non-null logic."""
    return F.filter("options", lambda option: option.logic.isNotNull())


def extract_rule_traits(blocks: DataFrame) -> DataFrame:
    """Return one row per measure and trait referenced by its rules, with the leaf count and values."""
    logic = col("option.logic")
    first_element = to_json(try_variant_get(parse_json(logic), "$[0]", "variant"))
    statement = when(logic.startswith("["), first_element).otherwise(logic)
    return (
        blocks.select(
            "measure_id", "release_code", explode(options_with_logic()).alias("option")
        )
        .select(
            "measure_id",
            "release_code",
            explode(string_values(statement)).alias("leaf"),
        )
        .filter(col("leaf").contains("|"))
        .groupBy("measure_id", before("leaf", "|").alias("trait"), "release_code")
        .agg(
            count("*").cast("int").alias("n_leaves"),
            concat_sorted_distinct(substr("leaf", instr("leaf", "|") + 1)).alias(
                "value_list"
            ),
        )
        .withColumn("field", field_name(col("trait")))
        .select(
            "measure_id", "trait", "release_code", "field", "n_leaves", "value_list"
        )
    )


def truth(statement: Statement, columns: Collection[str]) -> str:
    """Compile a statement to a SQL predicate over ``columns``, using three-valued logic.

    A leaf evaluates to null (unknown) if its column is null or missing. A list is an implicit AND.
    """
    match statement:
        case str():
            return any_of(_build_leaf_predicates([statement], columns))
        case list(operands) | {"and": list(operands)}:
            return all_of(truth(operand, columns) for operand in operands)
        case {"or": list(operands)}:
            leaves = [operand for operand in operands if isinstance(operand, str)]
            nested_predicates = [
                truth(operand, columns)
                for operand in operands
                if not isinstance(operand, str)
            ]
            return any_of(
                [*_build_leaf_predicates(leaves, columns), *nested_predicates]
            )
        case {"and": operand} | {"or": operand}:
            return truth(operand, columns)
        case {"not": operand}:
            return f"(NOT {truth(operand, columns)})"
    return UNKNOWN


def _build_leaf_predicates(
    leaves: list[str], columns: Collection[str]
) -> Iterator[str]:
    """Combine the leaves of an OR into one ``IN`` predicate per column."""
    values_by_column = defaultdict(list)
    for leaf in leaves:
        trait, separator, value = leaf.partition("|")
        values_by_column[
            column_of(field_of_trait(trait)) if separator else None
        ].append(sql_text(value))
    for column, literals in values_by_column.items():
        yield (
            f"{quoted(column)} IN ({', '.join(literals)})"
            if column in columns
            else UNKNOWN
        )


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions) or 'true'})"


@dataclass(frozen=True)
class Option:
    number: int
    text: str | None
    logic: Statement

    def truth(self, columns: Collection[str], whole_lists: bool = False) -> str:
        """Compile the logic to SQL. For a list, use only the first condition unless ``whole_lists`` is set."""
        first_only = isinstance(self.logic, list) and not whole_lists
        return truth(self.logic[0] if first_only else self.logic, columns)


@dataclass(frozen=True)
class Measure:
    id: int
    release: str
    code: str
    name: str
    description: str | None
    options: tuple[Option, ...]
    package_logic: Statement

    @classmethod
    def from_block(cls, row: Row) -> "Measure":
        conditional_options = (
            option for option in row.options if option.logic is not None
        )
        return cls(
            id=row.measure_id,
            release=row.release_code,
            code=row.measure_code,
            name=row.measure_name,
            description=row.description,
            options=tuple(
                Option(o.option_no, o.option_text, json.loads(o.logic))
                for o in conditional_options
            ),
            package_logic=json.loads(row.package_logic or "[]"),
        )

    @property
    def identity(self) -> str:
        """SQL struct expression for the measure's id and code, matching ``MEASURE_KEY_SCHEMA``."""
        return f"struct({self.id}L, {sql_text(self.code)})"

    @property
    def flag_column(self) -> str:
        return f"measure_{self.id}_applies"

    def applies(self, columns: Collection[str], whole_lists: bool = False) -> str:
        """Return a non-nullable SQL predicate that is true if any option's logic is true."""
        return f"({any_of(option.truth(columns, whole_lists) for option in self.options)} IS TRUE)"


@dataclass(frozen=True)
class Rulebook:
    """All non-baseline measures, sorted by id."""

    measures: tuple[Measure, ...]

    @classmethod
    def read(cls, blocks: DataFrame) -> "Rulebook":
        """Build a rulebook from the output of ``join_measure_blocks``."""
        rows = collect_settings(blocks, "the measure list")
        return cls(
            tuple(sorted(map(Measure.from_block, rows), key=lambda measure: measure.id))
        )

    def of_release(self, release: str) -> list[Measure]:
        return [measure for measure in self.measures if measure.release == release]

    def with_flags(self, homes: DataFrame, release: str) -> DataFrame:
        """Add a ``measure_<id>_applies`` column for each measure in the release."""
        columns = set(homes.columns)
        return homes.withColumns(
            {m.flag_column: expr(m.applies(columns)) for m in self.of_release(release)}
        )

    def flag_pairs(self, release: str) -> Column:
        """Pack the columns added by ``with_flags`` into an array of ``struct(measure_id, applies)``."""
        pairs = (
            f"struct({m.id}L, {quoted(m.flag_column)} AS applies)"
            for m in self.of_release(release)
        )
        return array_of(pairs, "struct<measure_id: bigint, applies: boolean>")

    def with_applicable(self, homes: DataFrame, release: str) -> DataFrame:
        """Add the ``applicable`` array: ``struct(measure_id, measure_code)`` per measure, null if not applicable."""
        columns = set(homes.columns)
        measure_exprs = (
            f"if({m.applies(columns)}, {m.identity}, NULL)"
            for m in self.of_release(release)
        )
        return homes.withColumn(
            "applicable", array_of(measure_exprs, MEASURE_KEY_SCHEMA)
        )


def explode_applicable_measures(homes: DataFrame) -> DataFrame:
    """Explode ``applicable`` into one row per home and measure, with ``measure_id`` and ``measure_code``."""
    return (
        homes.select("*", inline_outer("applicable"))
        .drop("applicable")
        .filter(col("measure_id").isNotNull())
    )
