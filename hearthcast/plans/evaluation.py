"""Evaluation metrics for the group-mean benchmarks and for completed training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    sqrt,
)

from hearthcast.domain import FUELS
from hearthcast.functions.scores import (
    mean_squared_error,
    mean_squared_log_error,
    r_squared,
)
from hearthcast.models.saved import SCORES_FILE
from hearthcast.models.yardsticks import with_group_means
from hearthcast.operators.homes import SUBSETS, split_by_id
from hearthcast.plans.homes import load_labelled_homes, load_study_homes
from hearthcast.plans.inputs import Inputs
from hearthcast.plans.training import SCORES_SCHEMA
from hearthcast.sources.storage import resolve_output_folder
from hearthcast.sources.text_files import ResultsFile, read_csv

STUDY_BENCHMARKS = {
    "overall": [],
    "by_floor_area": ["in_geometry_floor_area"],
    "by_climate_zone": ["in_climate_zone"],
}
COMPARED_METRICS = ("msle", "rmse", "r2")


def predict_group_means(inputs: Inputs) -> DataFrame:
    """Predict labels for each measure and fuel using the training mean by floor area and heating fuel."""
    model_keys = ["measure_code", "fuel"]
    groupings = {
        "like_homes": [*model_keys, "in_geometry_floor_area", "in_heating_fuel"],
        "all_homes": model_keys,
    }
    homes = (
        load_labelled_homes(inputs)
        .withColumn("subset", split_by_id())
        .withColumnRenamed("target_kwh", "label_kwh")
    )
    prediction = coalesce("like_homes", "all_homes", lit(0.0))
    return with_group_means(homes, "label_kwh", groupings).withColumn(
        "predicted_kwh", prediction
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the group-mean benchmark for each measure and fuel on the training and test sets."""
    eval_cols = col("label_kwh"), col("predicted_kwh")
    return (
        predict_group_means(Inputs(spark, data_dir))
        .groupBy("measure_code", "fuel", "subset")
        .agg(
            count("*").alias("n"),
            mean_squared_error(*eval_cols).alias("mse"),
            sqrt(mean_squared_error(*eval_cols)).alias("rmse"),
            r_squared(*eval_cols).alias("r2"),
            mean_squared_log_error(*eval_cols).alias("msle"),
        )
    )


def report_model_accuracy(
    spark: SparkSession, data_dir: str, models_dir: str
) -> DataFrame:
    """Recursively read a training run's score files and return one row of test R2 and RMSE per measure."""
    scores = read_csv(
        spark,
        models_dir,
        SCORES_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=SCORES_FILE,
    )
    scores_by_measure = (
        scores.groupBy("measure_code")
        .pivot("fuel", list(FUELS))
        .agg(F.max("test_r2").alias("r2"), F.max(sqrt("test_mse")).alias("rmse"))
    )
    metric_cols = (f"{fuel}_{metric}" for metric in ("r2", "rmse") for fuel in FUELS)
    measures = Inputs(spark, data_dir)["measure_list"]
    return measures.join(scores_by_measure, "measure_code").select(
        "measure_id", "measure_code", *metric_cols
    )


def model_comparison_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate three benchmark models on the extrapolation study and pivot their scores by model.

    Each model's scores are appended to a results file as one row. The returned table is that file transposed.
    """
    homes = with_group_means(
        load_study_homes(Inputs(spark, data_dir)), "label_kwh", STUDY_BENCHMARKS
    )
    group_means = array(*(coalesce(name, "overall") for name in STUDY_BENCHMARKS))
    predictions = map_from_arrays(lit(list(STUDY_BENCHMARKS)), group_means)
    eval_cols = col("label_kwh"), col("predicted_kwh")
    scores = (
        homes.select(
            "subset", "label_kwh", explode(predictions).alias("model", "predicted_kwh")
        )
        .groupBy("model", "subset")
        .agg(
            count("*").alias("n"),
            mean_squared_log_error(*eval_cols).alias("msle"),
            sqrt(mean_squared_error(*eval_cols)).alias("rmse"),
            F.round(r_squared(*eval_cols), 9).alias("r2"),
        )
        .collect()
    )

    stats = ("n", *COMPARED_METRICS)
    schema = "model string, " + ", ".join(
        f"{subset}_{stat} double" for subset in SUBSETS for stat in stats
    )
    results = ResultsFile(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/yardstick_results.csv",
        schema,
    )
    for name in STUDY_BENCHMARKS:
        model_scores = {
            f"{row.subset}_{stat}": row[stat]
            for row in scores
            if row.model == name
            for stat in stats
        }
        results.append(name, {"model": name, **model_scores})

    args = ", ".join(
        f"'{s}', '{metric}', {s}_n, {s}_{metric}"
        for s in SUBSETS
        for metric in COMPARED_METRICS
    )
    return (
        results.read()
        .selectExpr(
            "model",
            f"stack({len(SUBSETS) * len(COMPARED_METRICS)}, {args}) AS (subset, metric, n, score)",
        )
        .filter(col("n") > 0)
        .groupBy("subset", "metric")
        .pivot("model", list(STUDY_BENCHMARKS))
        .agg(F.max("score"))
    )
