"""Verify the physical plan properties that jobs rely on at scale."""

import re

import pytest

from hearthcast.operators.weather import aggregate_climate_by_file, with_delivery_times
from hearthcast.plans import features, homes, rules, savings, traits, weather
from hearthcast.plans.inputs import Inputs
from hearthcast.sources.raw_files import read_epw_files


@pytest.fixture
def plan_of(spark, small_dir):
    """Yield a function that returns a job's physical plan, with auto-broadcast disabled to simulate large inputs."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield lambda job: job(
        spark, small_dir
    )._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "job",
    [
        homes.homes_prepare,
        homes.homes_harmonise,
        homes.train_test_split,
        homes.hot_cold_split,
        homes.training_targets,
        weather.homes_current_weather,
        weather.homes_future_weather,
        traits.draw_root_traits,
        savings.home_tariffs,
        savings.home_dollar_savings,
        features.encode_ordinal,
        features.encode_binary,
        features.feature_matrix,
    ],
    ids=lambda job: job.__name__,
)
def test_home_jobs_avoid_shuffles_python_udfs_and_cross_joins(plan_of, job):
    assert not re.search(r"\bExchange|Python|Arrow|Cartesian|NestedLoop", plan_of(job))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(weather.homes_future_weather)
    assert "EqualTo(measure_code,2024_1_0)" in plan
    assert (
        "ReadSchema: struct<bldg_id:bigint,measure_code:string,in_county:string>"
        in plan
    )


def test_requests_are_hash_partitioned_only_by_request_id(plan_of):
    plan = plan_of(lambda spark, data_dir: Inputs(spark, data_dir).requests)
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["request_id"]


def test_county_preview_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(homes.lake_county_preview))


@pytest.mark.parametrize(
    "job",
    [rules.applicability_share, rules.rule_option_hits, rules.rule_full_reading_gap],
)
def test_all_rules_share_one_scan_per_release(plan_of, job):
    assert plan_of(job).count("FileScan") == 2


def test_weather_files_are_partially_aggregated_before_shuffle(plan_of, tmp_path):
    def aggregate_with_delivery_times(spark, data_dir):
        inputs = Inputs(spark, data_dir)
        climate_df = aggregate_climate_by_file(
            read_epw_files(spark, str(tmp_path)), inputs.counties
        )
        return with_delivery_times(
            climate_df, inputs["epw_lines"].filter("line_no = 1")
        )

    plan = plan_of(aggregate_with_delivery_times)
    assert plan.count("FileScan text") == 1
    assert (
        "partial_count(temp" in plan.split("FileScan text")[0].rsplit("Exchange", 1)[1]
    )
