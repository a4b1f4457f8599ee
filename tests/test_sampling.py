"""Verify that random samples follow their expected distributions and depend only on the seed."""

import csv
import math
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hearthcast.operators.population import PopulationSampler, MaterializedProbabilities
from hearthcast.operators.requests import filter_accepted
from hearthcast.plans import (
    homes,
    savings,
    savings_sql,
    traits,
    traits_sql,
)
from hearthcast.plans.inputs import Inputs
from hearthcast.sources.storage import materialize
from tests.helpers import Database, assert_binomial_count, assert_same_rows, records


def get_probabilities_by_line(database: Database) -> dict[tuple, Counter]:
    probabilities = defaultdict(Counter)
    for row in database.records(traits_sql.PROBABILITIES):
        probabilities[row["release_code"], row["file_name"], row["parent_values"]][
            row["option_text"]
        ] += row["probability"]
    return dict(probabilities)


def assert_matches_distribution(
    observed: dict[tuple, Counter], probabilities: dict[tuple, Counter]
) -> None:
    for key, counts in observed.items():
        assert counts.keys() <= probabilities[key].keys()
        for option, probability in probabilities[key].items():
            assert_binomial_count(counts[option], counts.total(), min(probability, 1.0))


def pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split("|"))


def test_root_traits_match_expected_distribution(spark, medium_dir, medium_db):
    probabilities = get_probabilities_by_line(medium_db)
    observed = defaultdict(Counter)
    for row in records(traits.draw_root_traits(spark, medium_dir)):
        observed[row["release_code"], row["file_name"], ""][row["option_text"]] += 1
    home_counts = {
        release: df.count()
        for release, df in Inputs(spark, medium_dir).baseline_by_release().items()
    }
    expected = {
        (release, file_name, parents): home_counts[release]
        for release, file_name, parents in probabilities
        if not parents
    }
    assert {key: counts.total() for key, counts in observed.items()} == expected
    assert_matches_distribution(observed, probabilities)


def test_conditional_trait_matches_distribution_given_parent_values(
    spark, medium_dir, medium_db
):
    result_df = traits.draw_conditional_trait(spark, medium_dir, "Tenure.tsv")
    matched_homes_sql = f"""
        SELECT release_code, bldg_id, parent_values,
               row_number() OVER (PARTITION BY release_code, parent_values ORDER BY bldg_id) - 1 AS group_index
        FROM ({traits_sql.HOME_PARENT_VALUES})
        SEMI JOIN ({traits_sql.PROBABILITIES}) USING (release_code, file_name, parent_values)
        WHERE file_name = 'Tenure.tsv'
    """
    assert_same_rows(result_df.drop("option_text"), medium_db.table(matched_homes_sql))
    observed = defaultdict(Counter)
    for row in records(result_df):
        observed[row["release_code"], "Tenure.tsv", row["parent_values"]][
            row["option_text"]
        ] += 1
    assert_matches_distribution(observed, get_probabilities_by_line(medium_db))


def test_join_sampling_matches_broadcast_sampling(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    requests_df = materialize(filter_accepted(inputs.requests), "requests")
    broadcast = MaterializedProbabilities(inputs["trait_lines"])
    joined = MaterializedProbabilities(inputs["trait_lines"], max_broadcast_bytes=0)
    assert broadcast.tables is not None and joined.tables is None
    samplers = (
        PopulationSampler(probabilities, inputs.graphs, seed=7)
        for probabilities in (broadcast, joined)
    )
    assert_same_rows(
        *(sampler.draw(requests_df, 3, ["2022_1"])["2022_1"] for sampler in samplers)
    )


def test_split_holds_out_a_quarter_of_homes(spark, medium_dir):
    counts = (
        homes.train_test_split(spark, medium_dir)
        .groupBy("measure_code")
        .pivot("subset")
        .count()
        .collect()
    )
    assert len(counts) > 10
    for row in counts:
        assert_binomial_count(row.test, row.test + row.train, 0.25)


def test_approximate_quartiles_are_within_rank_error_tolerance(
    spark, medium_dir, medium_db
):
    savings_by_measure = defaultdict(list)
    for row in medium_db.records(
        f"FROM ({savings_sql.HOME_DOLLAR_SAVINGS}) WHERE dollars IS NOT NULL ORDER BY dollars"
    ):
        savings_by_measure[row["measure_id"]].append(row["dollars"])
    actual = savings.dollar_savings_quartiles_approx(spark, medium_dir).collect()
    assert {row.measure_id: row.n for row in actual} == {
        key: len(values) for key, values in savings_by_measure.items()
    }
    for row in actual:
        values = savings_by_measure[row.measure_id]
        assert row.mean_dollars == pytest.approx(sum(values) / row.n)
        for quantile, value in ((0.25, row.q25), (0.5, row.median), (0.75, row.q75)):
            min_index = math.floor((quantile - 0.001) * row.n) - 1
            max_index = math.ceil((quantile + 0.001) * row.n)
            assert values[min_index] <= value <= values[max_index]
