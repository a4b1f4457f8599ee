"""A lightweight model of baseline electricity use, with feature importance and what-if analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, explode, expr, lit

from hearthcast.domain import DEFAULT_SEED
from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import fit_steps
from hearthcast.frames import from_records
from hearthcast.functions.numbers import clip_at_zero
from hearthcast.functions.scores import mean_squared_log_error, r_squared
from hearthcast.functions.text import quoted, sql_text
from hearthcast.models.ensembles import fit_boosted_trees
from hearthcast.models.importance import split_counts
from hearthcast.models.regressors import UNTRAINED
from hearthcast.models.saved import SCORES_FILE, FittedModel
from hearthcast.models.training_rows import TrainingDataset, Trial
from hearthcast.operators import profiling
from hearthcast.operators.homes import TEST, is_training, prepare, with_label
from hearthcast.plans.features import LABELLED_COLUMNS
from hearthcast.plans.inputs import Inputs
from hearthcast.plans.profiles import load_typical_home, store_typical_home
from hearthcast.session import run_concurrently
from hearthcast.sources.storage import (
    materialize,
    resolve_output_folder,
    new_scratch_path,
)
from hearthcast.sources.text_files import write_csv_file

QUICK_MODEL_PARAMS = {
    "n_trees": 50,
    "max_depth": 2,
    "learning_rate": 0.1,
    "row_share": 1.0,
    "feature_share": 1.0,
    "min_leaf_homes": 1,
    "min_gain": 0.0,
}
UNLISTED_VALUE = "Unlisted"


def _train(homes: DataFrame, inputs: Inputs) -> FittedModel:
    steps = fit_steps(homes, inputs.plan)
    trial = Trial(0, QUICK_MODEL_PARAMS)
    dataset = TrainingDataset(
        homes.filter(is_training()), FeatureEncoder([steps]), 1, DEFAULT_SEED
    )
    return FittedModel(
        steps, fit_boosted_trees(dataset, trial) if dataset.labels(trial) else UNTRAINED
    )


def _predict(model: FittedModel, homes: DataFrame) -> DataFrame:
    return model.transform(homes).withColumn(
        "predicted_kwh", clip_at_zero("predicted_kwh")
    )


def baseline_quick_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save 50 shallow boosted trees on home traits only, then score every home with the reloaded model.

    The test set's mean squared log error and R2 are written to the model directory.
    """
    inputs = Inputs(spark, data_dir)
    model_dir = resolve_output_folder(spark, output_dir)
    homes = prepare(
        with_label(inputs.baseline(), "out_electricity_kwh", clipped=True),
        inputs.plan,
        LABELLED_COLUMNS,
    )
    _train(homes, inputs).save(spark, model_dir)
    predictions = _predict(FittedModel.load(spark, model_dir), homes)
    scored = materialize(
        predictions.select("bldg_id", "subset", "label_kwh", "predicted_kwh"),
        "predictions",
    )
    eval_columns = F.col("label_kwh"), F.col("predicted_kwh")
    metrics = scored.filter(F.col("subset") == TEST).agg(
        mean_squared_log_error(*eval_columns).alias("test_msle"),
        r_squared(*eval_columns).alias("test_r2"),
    )
    write_csv_file(spark, f"{model_dir}/{SCORES_FILE}", [metrics.first().asDict()])
    return scored


def split_count_importance(
    spark: SparkSession, models_dir: str, top: int = 10
) -> DataFrame:
    """Return the saved quick model's top features, ranked by split count."""
    counts = split_counts(FittedModel.load(spark, models_dir))
    top_features = sorted(counts, key=lambda feature: (-counts[feature], feature))[:top]
    records = [
        {
            "rank_no": rank_no,
            "feature": feature,
            "n_splits": counts[feature],
            "total_splits": counts.total(),
        }
        for rank_no, feature in enumerate(top_features, start=1)
    ]
    return from_records(
        spark, records, "rank_no int, feature string, n_splits int, total_splits int"
    )


def what_if_typical_home(
    spark: SparkSession, data_dir: str, models_dir: str, profile_dir: str | None = None
) -> DataFrame:
    """Predict the change in the stored typical home's electricity use, varying one input at a time.

    Each categorical input is evaluated with every observed value and with one unseen category.
    """
    inputs = Inputs(spark, data_dir)
    prepared = prepare(inputs.baseline(), inputs.plan)

    def get_typical_home() -> DataFrame:
        return load_typical_home(
            spark,
            profile_dir
            or store_typical_home(prepared, new_scratch_path(spark, "profile")),
        )

    model, typical_home = run_concurrently(
        spark, lambda: FittedModel.load(spark, models_dir), get_typical_home
    )
    base_case = _predict(model, typical_home).first()
    scenarios = (
        profiling.data_dictionary(prepared.drop("in_county"))
        .filter(F.col("column_type") == profiling.TEXT_TYPE)
        .select(
            "column_name",
            explode(array_union("values", lit([UNLISTED_VALUE]))).alias("value_text"),
        )
        .withColumns(
            {
                field.name: lit(base_case[field.name]).cast(field.dataType)
                for field in typical_home.schema
            }
        )
    )
    string_cols = [
        name for name, data_type in typical_home.dtypes if data_type == "string"
    ]
    typical_value = expr(
        f"map({', '.join(f'{sql_text(col)}, {quoted(col)}' for col in string_cols)})[column_name]"
    )
    overrides = {
        col: expr(f"if(column_name = {sql_text(col)}, value_text, {quoted(col)})")
        for col in string_cols
    }
    perturbed = scenarios.withColumns(
        {"is_typical": typical_value.eqNullSafe(F.col("value_text")), **overrides}
    )
    change_kwh = (F.col("predicted_kwh") - base_case.predicted_kwh).alias("change_kwh")
    return _predict(model, perturbed).select(
        "column_name", "value_text", "is_typical", "predicted_kwh", change_kwh
    )
