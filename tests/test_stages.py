from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import avg, count

from hearthcast.features.stages import (
    AttachClimate,
    EncodeFeatures,
    PrepareHomes,
    store_climates,
)
from hearthcast.plans.inputs import Inputs
from tests.helpers import assert_same_rows

LABEL = "out_site_energy_kwh"


def test_pipeline_round_trips_and_supports_climate_override(
    spark, medium_dir, tmp_path
):
    inputs = Inputs(spark, medium_dir)
    climate_dir = str(tmp_path / "climates")
    store_climates(inputs.current_climate, inputs.future_climate, climate_dir)
    homes_df = inputs.baseline("2022_1").dropna(subset=LABEL)
    train_df = homes_df.filter("bldg_id % 4 <> 0")
    test_df = homes_df.filter("bldg_id % 4 = 0")
    stages = [
        PrepareHomes(columnPlan=inputs.plan.to_json(), release="2022_1"),
        AttachClimate(climateDir=climate_dir),
        EncodeFeatures(
            columnPlan=inputs.plan.to_json(), labelCol=LABEL, featuresCol="x"
        ),
        LinearRegression(featuresCol="x", labelCol=LABEL, regParam=100.0),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.save(str(tmp_path / "pipeline"))
    reloaded_model = PipelineModel.load(str(tmp_path / "pipeline"))

    current_df = reloaded_model.transform(test_df)
    assert_same_rows(
        current_df.select("bldg_id", "prediction"),
        model.transform(test_df).select("bldg_id", "prediction"),
    )
    assert (
        RegressionEvaluator(labelCol=LABEL, metricName="r2").evaluate(current_df) > 0.6
    )

    future_df = reloaded_model.transform(
        test_df, {reloaded_model.stages[1].yearRange: "2080-2099"}
    )
    (current_count, current_temp), (future_count, future_temp) = (
        df.agg(count("prediction"), avg("avg_temp")).first()
        for df in (current_df, future_df)
    )
    assert future_count == current_count and future_temp > current_temp
