"""Unit tests for column expressions and rule logic, using hand-computed expected values."""

import itertools
import random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from hearthcast.frames import array_of, from_records
from hearthcast.functions.climate import dew_point
from hearthcast.functions.json_text import object_entries, parse_tagged
from hearthcast.functions.randomness import permute_index
from hearthcast.functions.text import (
    format_key_value_pairs,
    decimal_number,
    field_name,
    field_of_trait,
    sql_text,
    whole_number,
)
from hearthcast.operators.column_plan import parse_ordinal_map
from hearthcast.operators.rules import Measure, Option, truth
from hearthcast.operators.trait_graph import Trait, TraitGraph
from tests.helpers import assert_binomial_count
from tests.odd_tables import EDGE_CASE_STRINGS


def apply_column_function(spark, function, texts) -> list:
    df = from_records(spark, [{"text": text} for text in texts], "text string")
    return [row[0] for row in df.select(function(col("text"))).collect()]


def test_field_names(spark):
    fields = {
        "EVCharger-Level2Ready": "in.ev_charger_level2_ready",
        "County and PUMA": "in.county_and_puma",
        "Misc::Rain Tank": "in.misc/rain_tank",
        "HVACZoneDampers": "in.hvac_zone_dampers",
        "aBcDe ÉTÉ": "in.a_bc_de_été",
    }
    assert (
        apply_column_function(spark, field_name, fields)
        == list(map(field_of_trait, fields))
        == list(fields.values())
    )


def test_number_parsing_is_strict(spark):
    invalid = [" 1", "1.", ".5", "NaN", "1d", "1\n", "", None]
    assert apply_column_function(
        spark, decimal_number, ["-4.3", "+9.8e-05", *invalid]
    ) == [-4.3, 9.8e-05] + [None] * len(invalid)
    assert apply_column_function(
        spark, whole_number, ["007", "6+", "1234567890", "-1"]
    ) == [7, None, None, None]


def test_sql_string_literals_round_trip(spark):
    texts = [*EDGE_CASE_STRINGS, "${spark.app.name}", "\\u0041 \\n \\%", "--", None]
    assert (
        spark.range(1).select(array_of(map(sql_text, texts), "string")).first()[0]
        == texts
    )


def test_key_value_pairs_sort_by_key_not_by_formatted_string(spark):
    assert (
        spark.range(1)
        .select(format_key_value_pairs(expr("map('a1', 'x', 'a', 'y')")))
        .first()[0]
        == "a=y|a1=x"
    )


def test_json_object_parsing_is_strict(spark):
    long_text = '\\"x' * 50_000
    invalid = ["{} {}", "[{}]", '{"a": NaN}', '{"a": "x']
    texts = [
        '{"a": 1, "b": "1", "a": null, "c": [1]}',
        f'{{"a": "{long_text}"}}',
        *invalid,
    ]
    typed, long, *rejected = apply_column_function(
        spark, lambda text: object_entries(parse_tagged(text)), texts
    )
    assert typed == {"a": (None, None), "b": ("1", None), "c": (None, "[1]")}
    assert long["a"].text == '"x' * 50_000
    assert rejected == [None] * 4


def test_dew_point(spark):
    readings_df = spark.sql(
        "VALUES (20D, 100D), (20D, 50D), (20D, 0D), (-243.5D, 50D), (NULL, 50D)"
    )
    actual = [
        row[0]
        for row in readings_df.select(dew_point(col("col1"), col("col2"))).collect()
    ]
    assert actual == [
        pytest.approx(20),
        pytest.approx(9.27, abs=0.01),
        None,
        None,
        None,
    ]


def test_ordinal_maps_skip_malformed_pairs():
    assert parse_ordinal_map("a|1|b|two|a|-3||4|dangling") == {"a": -3, "": 4}
    assert parse_ordinal_map(None) == {}


def test_permute_index_generates_uniform_permutations(spark):
    positions_df = spark.range(4 * 6_000).selectExpr(
        "id div 4 AS key", "id % 4 AS position"
    )
    permuted_df = positions_df.withColumn(
        "place", permute_index(spark, "position", lit(4), xxhash64("key"))
    )
    orderings_df = permuted_df.groupBy("key").agg(
        sort_array(collect_list(struct("position", "place"))).place.alias("order")
    )
    counts = {
        tuple(order): count
        for order, count in orderings_df.groupBy("order").count().collect()
    }
    assert counts.keys() == set(itertools.permutations(range(4)))
    for count in counts.values():
        assert_binomial_count(count, 6_000, 1 / 24)


def reference_evaluate_statement(statement, home: dict) -> bool | None:
    if isinstance(statement, str):
        trait, value = statement.split("|")
        home_value = home.get(f"in_{trait.lower()}")
        return None if home_value is None else home_value == value
    operator, operands = (
        ("and", statement)
        if isinstance(statement, list)
        else next(iter(statement.items()))
    )
    if operator == "not":
        return {True: False, False: True, None: None}[
            reference_evaluate_statement(operands, home)
        ]
    results = [reference_evaluate_statement(operand, home) for operand in operands]
    short_circuit_value = operator == "or"
    return (
        short_circuit_value
        if short_circuit_value in results
        else None if None in results else not short_circuit_value
    )


def random_statement(rng: random.Random, depth: int):
    kind = rng.choice(["and", "or", "not", "list", "leaf"]) if depth else "leaf"
    if kind == "leaf":
        return f"{rng.choice(['A', 'B', 'C', 'Absent'])}|{rng.choice('xy')}"
    if kind == "not":
        return {"not": random_statement(rng, depth - 1)}
    operands = [random_statement(rng, depth - 1) for _ in range(rng.randrange(4))]
    return operands if kind == "list" else {kind: operands}


def test_rules_follow_three_valued_logic(spark):
    rng = random.Random(3)
    statements = [random_statement(rng, 4) for _ in range(200)]
    homes = [
        dict(zip(("in_a", "in_b", "in_c"), values))
        for values in itertools.product(["x", "y", None], repeat=3)
    ]
    df = from_records(spark, homes, "in_a string, in_b string, in_c string")
    rows = df.select(
        array_of((truth(statement, df.columns) for statement in statements), "boolean")
    ).collect()
    for home, (results,) in zip(homes, rows, strict=True):
        assert results == [
            reference_evaluate_statement(statement, home) for statement in statements
        ]


def test_only_first_condition_is_evaluated_by_default(spark):
    with_rules = Measure(
        1, "2024_1", "code", "name", None, (Option(1, None, ["A|x", "B|x"]),), []
    )
    without_rules = Measure(2, "2024_1", "code", "name", None, (), [])
    df = spark.sql("SELECT 'x' AS in_a, 'y' AS in_b")
    conditions = (
        with_rules.applies(df.columns),
        with_rules.applies(df.columns, True),
        without_rules.applies(df.columns),
    )
    assert tuple(df.selectExpr(*conditions).first()) == (True, False, False)


def test_known_trait_breaks_dependency_cycle_and_skips_parents():
    def make_trait(name: str, *parents: str) -> Trait:
        return Trait(
            name,
            field_of_trait(name),
            f"{name}.tsv",
            parents,
            tuple(map(field_of_trait, parents)),
            2,
        )

    graph = TraitGraph.build(
        [
            make_trait("A", "B"),
            make_trait("B", "C"),
            make_trait("C", "A", "Gone"),
            make_trait("D"),
        ],
        ["in.a", "in.d"],
    )
    assert graph.draw_levels([]) == {
        "A": None,
        "B": None,
        "C": None,
        "Gone": None,
        "D": 0,
    }
    assert graph.draw_levels(["in.c"]) == {"A": 1, "B": 0, "D": 0}
    assert graph.draw_levels(["in.a"]) == {"D": 0}
