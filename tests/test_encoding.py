"""Test multi-model feature encoding with manually defined feature steps."""

from hearthcast.features.encoders import BINARY, TARGET
from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import NUMERIC, CodeMapping, Feature, FeatureSteps


def test_encodes_per_model_features_without_higher_order_functions(spark):
    numeric_feature = Feature("in_size", NUMERIC, "in_size", None, 10.0, 30.0, 15.0)
    binary_feature = Feature("in_wall_0", BINARY, "in_wall", 1, 0.0, 1.0, 0.5)
    target_feature = Feature("in_wall", TARGET, "in_wall", None, 100.0, 300.0, 200.0)
    encoder = FeatureEncoder(
        [
            FeatureSteps(
                "a",
                9,
                (binary_feature, numeric_feature),
                {
                    binary_feature.source: CodeMapping(
                        {"Brick": 1.0, "O'Wood": 2.0}, 0.0, 3.0
                    )
                },
            ),
            FeatureSteps("b", 9, (numeric_feature,), {}),
            FeatureSteps(
                "c",
                9,
                (target_feature,),
                {target_feature.source: CodeMapping({"Brick": 300.0}, 200.0, 150.0)},
            ),
        ]
    )
    cases = [
        ((0, "O'Wood", 50), [1.0, 2.0]),
        ((0, "Straw", None), [0.0, 0.25]),
        ((0, None, 10), [1.0, 0.0]),
        ((1, "Brick", 20), [0.5]),
        ((2, "Brick", 20), [1.0]),
        ((2, "O'Wood", 20), [0.5]),
        ((2, None, 20), [0.25]),
        ((None, "Brick", 20), []),
    ]
    homes_df = spark.createDataFrame(
        [home for home, _ in cases], "model_no int, in_wall string, in_size int"
    )
    scaled_df = encoder.with_codes(homes_df, "model_no").select(
        encoder.scaled(True, "model_no").alias("scaled")
    )
    assert [row.scaled for row in scaled_df.collect()] == [
        features for _, features in cases
    ]
    plan = scaled_df._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(" not in plan and "zip_with(" not in plan


def test_skips_per_row_lookup_for_values_shared_by_candidate_models(spark):
    binary_feature = Feature("in_wall_0", BINARY, "in_wall", 0, 0.0, 1.0, 0.5)
    shared_codes, other_codes = (
        {binary_feature.source: CodeMapping({"Brick": code}, 0.0, 0.0)}
        for code in (1.0, 2.0)
    )
    encoder = FeatureEncoder(
        [
            FeatureSteps("", 9, (binary_feature,), codes)
            for codes in (shared_codes, other_codes, shared_codes)
        ]
    )
    homes_df = spark.createDataFrame(
        [(0, "Brick"), (2, "Brick"), (2, None)], "model_no int, in_wall string"
    )
    scaled_df = encoder.with_codes(homes_df).select(
        encoder.scaled(True, "model_no", among=[0, 2]).alias("scaled")
    )
    assert [row.scaled for row in scaled_df.collect()] == [[1.0], [1.0], [0.0]]
    features_sql = (
        scaled_df._jdf.queryExecution().optimizedPlan().expressions().head().sql()
    )
    assert (
        features_sql.count("model_no") == 1
    ), "only the array's length depends on the model"
