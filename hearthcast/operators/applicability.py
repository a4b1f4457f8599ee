"""Reports on upgrade applicability across a housing stock.

Each report scans each release once and partially aggregates within partitions, so only the counts are
shuffled.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, regexp_count, substr, when

from hearthcast.frames import array_of, from_records, union_all
from hearthcast.operators.rules import Measure, Rulebook, truth

# Takes a measure and the available home columns; returns rows of SQL aggregate expressions, one per report column.
CountExprBuilder = Callable[[Measure, set[str]], Iterable[Sequence[str]]]


def _count_by_measure(
    home_dfs: Mapping[str, DataFrame],
    rules: Rulebook,
    schema: str,
    build_exprs: CountExprBuilder,
    by: Sequence[str] = (),
) -> DataFrame:
    empty_df = next(iter(home_dfs.values())).limit(0)

    def to_struct_sql(measure: Measure, row: Sequence[str]) -> str:
        return f"struct({measure.id}L, {', '.join(f'{expr} AS c{index}' for index, expr in enumerate(row))})"

    def aggregate_release(release: str) -> DataFrame:
        df = home_dfs.get(release, empty_df)
        structs = (
            to_struct_sql(m, row)
            for m in rules.of_release(release)
            for row in build_exprs(m, set(df.columns))
        )
        counts_df = df.groupBy(*by).agg(
            array_of(structs, f"struct<measure_id bigint, {schema}>").alias("rows")
        )
        return counts_df.select(*by, inline("rows"))

    return union_all(
        map(
            aggregate_release,
            sorted({*home_dfs, *(measure.release for measure in rules.measures)}),
        )
    )


def _count_if_exprs(*conditions: str) -> list[str]:
    return [f"count_if({condition})" for condition in conditions]


def compute_applicability_by_state(
    home_dfs: Mapping[str, DataFrame], rules: Rulebook
) -> DataFrame:
    """Compute the fraction of homes that each measure applies to, by state."""

    def build_exprs(measure: Measure, columns: set[str]) -> Iterable[Sequence[str]]:
        yield _count_if_exprs("true", measure.applies(columns))

    counts_df = _count_by_measure(
        home_dfs,
        rules,
        "n_homes bigint, n_applicable bigint",
        build_exprs,
        by=["in_state"],
    )
    applicability = (col("n_applicable") / col("n_homes")).alias("applicability")
    return counts_df.select(
        "measure_id", "in_state", "n_homes", "n_applicable", applicability
    )


def count_option_outcomes(
    home_dfs: Mapping[str, DataFrame], rules: Rulebook
) -> DataFrame:
    """Count the homes for which each option is true, false, unknown, or its measure's only true option.

    Homes are first aggregated by their pattern of outcomes across a measure's options, so each
    option is evaluated only once per home.
    """

    def build_pattern_sql(measure: Measure, columns: set[str]) -> str:
        """Return a SQL struct of the measure ID and one letter per option: t (true), f (false) or u (unknown)."""
        outcome_exprs = (
            f"coalesce(left(string({o.truth(columns)}), 1), 'u')"
            for o in measure.options
        )
        return f"struct({measure.id}L, concat({', '.join(outcome_exprs)}))"

    def evaluate_options(release: str, df: DataFrame) -> DataFrame:
        structs = (
            build_pattern_sql(m, set(df.columns))
            for m in rules.of_release(release)
            if m.options
        )
        return df.select(
            inline(array_of(structs, "struct<measure_id bigint, outcomes string>"))
        )

    outcomes_df = union_all(
        evaluate_options(release, df) for release, df in home_dfs.items()
    )
    counts_df = outcomes_df.groupBy("measure_id", "outcomes").count()
    records = (
        {
            "measure_id": measure.id,
            "option_no": option.number,
            "option_text": option.text,
            "place": position,
        }
        for measure in rules.measures
        for position, option in enumerate(measure.options, start=1)
    )
    schema = "measure_id bigint, option_no int, option_text string, place int"
    options_df = from_records(counts_df.sparkSession, records, schema)
    outcome = substr("outcomes", "place", lit(1))
    conditions = {
        "n_true": outcome == "t",
        "n_false": outcome == "f",
        "n_unknown": outcome == "u",
        "n_sole": (outcome == "t") & (regexp_count("outcomes", lit("t")) == 1),
    }
    return (
        options_df.join(counts_df, "measure_id", "left")
        .groupBy("measure_id", "option_no", "option_text")
        .agg(
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def compare_rule_interpretations(
    home_dfs: Mapping[str, DataFrame], rules: Rulebook
) -> DataFrame:
    """Count applicable homes using the first listed condition, all conditions, and all plus package logic."""

    def build_exprs(measure: Measure, columns: set[str]) -> Iterable[Sequence[str]]:
        strict_predicate = measure.applies(columns, whole_lists=True)
        package_predicate = (
            f"{strict_predicate} AND {truth(measure.package_logic, columns)}"
        )
        yield _count_if_exprs(
            "true", measure.applies(columns), strict_predicate, package_predicate
        )

    return _count_by_measure(
        home_dfs,
        rules,
        "n_homes bigint, n_first bigint, n_all bigint, n_package bigint",
        build_exprs,
    )
