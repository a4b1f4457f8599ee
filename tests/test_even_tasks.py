"""Test that expensive per-row work is balanced across tasks, regardless of skew in the input files."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import fit_scaling
from hearthcast.models import training_rows
from hearthcast.operators import sizing


@pytest.fixture
def eight_splits(spark, monkeypatch):
    monkeypatch.setattr(sizing, "parallelism", lambda _: 8)
    return spark.range(0, 800, numPartitions=8)


def test_rebalances_partitions_skewed_by_filter(eight_splits):
    rebalanced_rows = (
        sizing.spread(eight_splits.filter("id < 200"))
        .select("id", spark_partition_id())
        .collect()
    )
    ids, partition_ids = zip(*rebalanced_rows)
    assert sorted(ids) == list(range(200))
    assert all(
        24 <= partition_ids.count(partition_id) <= 26 for partition_id in range(8)
    )


@pytest.mark.parametrize("condition", ["id % 4 = 0", "id < 0"])
def test_balanced_or_empty_scan_is_not_shuffled(eight_splits, condition):
    filtered_df = eight_splits.filter(condition)
    assert sizing.spread(filtered_df) is filtered_df


def test_each_training_file_is_encoded_by_a_separate_task(spark, monkeypatch):
    monkeypatch.setattr(training_rows, "ROWS_PER_FILE", 25)
    homes_df = spark.range(200).selectExpr(
        "id AS bldg_id", "'train' AS subset", "id % 9 AS in_a", "sqrt(id) AS label_kwh"
    )
    training_df = training_rows.TrainingDataset(
        homes_df, FeatureEncoder([fit_scaling(homes_df)]), 3, seed=1
    ).of(0)
    task_ids = [re.search(r"part-(\d+)", path)[1] for path in training_df.inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 8
    assert training_df.count() == 200
