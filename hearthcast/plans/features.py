"""Feature encoding and scaling jobs for baseline homes, as individual steps and as a full pipeline."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnan,
    lit,
    lpad,
    posexplode_outer,
    when,
)

from hearthcast.domain import PERIODS
from hearthcast.features.encoders import (
    BINARY,
    ORDINAL,
    TARGET,
    select_encodings,
    encode_with_fitted_codes,
    encode_ordinals,
    compute_training_ranges,
)
from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.stages import (
    CURRENT_PERIOD,
    AttachClimate,
    EncodeFeatures,
    PrepareHomes,
    store_climates,
)
from hearthcast.features.steps import FeatureSteps, fit_scaling, fit_steps
from hearthcast.frames import map_positions_to_names, union_all
from hearthcast.operators import weather
from hearthcast.operators.homes import is_training, prepare, split_by_id, with_label
from hearthcast.plans.homes import load_study_homes
from hearthcast.plans.inputs import Inputs
from hearthcast.session import map_concurrently, run_concurrently
from hearthcast.sources.storage import resolve_output_folder, write_table

LABELLED_COLUMNS = ("bldg_id", "in_county", "subset", "label_kwh")

# Tolerance for scaled values that fall outside [0, 1] due to rounding error.
RANGE_TOLERANCE = 1e-6


def _prepare_baseline_homes(inputs: Inputs) -> DataFrame:
    """Prepare baseline homes with electricity use as the label. Unlabelled homes get a null subset."""
    label = col("out_electricity_kwh")
    homes = inputs.baseline().withColumns(
        {"label_kwh": label, "subset": when(label.isNotNull(), split_by_id())}
    )
    return prepare(homes, inputs.plan, LABELLED_COLUMNS)


def prepare_study_homes(inputs: Inputs) -> DataFrame:
    """Prepare the extrapolation study homes and join the current climate features."""
    homes, plan = run_concurrently(
        inputs.spark, lambda: load_study_homes(inputs), lambda: inputs.plan
    )
    return weather.join_climate(
        prepare(homes, plan, LABELLED_COLUMNS), inputs.current_lookup
    )


def _unpivot_features(
    homes: DataFrame, steps: FeatureSteps, *extra_cols: str
) -> DataFrame:
    encoder = FeatureEncoder([steps])
    scaled = encoder.with_codes(homes).select(
        "bldg_id", *extra_cols, encoder.scaled(fill_nulls=False).alias("scaled")
    )
    exploded = scaled.select(
        "bldg_id", *extra_cols, posexplode_outer("scaled").alias("position", "scaled")
    )
    feature_names = [feature.name for feature in steps.features]
    return map_positions_to_names(exploded, feature_names, "feature").select(
        "bldg_id", "feature", *extra_cols, "scaled"
    )


def encode_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode ordinal categories as integers using the column plan's mappings and the built-in ones."""
    inputs = Inputs(spark, data_dir)
    homes = _prepare_baseline_homes(inputs)
    return encode_ordinals(homes, select_encodings(inputs.plan, homes, ORDINAL))


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary-encode nominal categories, indexed by first appearance in the training set."""
    inputs = Inputs(spark, data_dir)
    homes = _prepare_baseline_homes(inputs)
    code = coalesce(col("code").cast("int"), lit(0))
    bits = lpad(F.bin(code), coalesce("width", lit(1)), "0")
    encoded = encode_with_fitted_codes(
        homes, select_encodings(inputs.plan, homes, BINARY)
    )
    return encoded.select(
        "bldg_id", "column_name", code.alias("code"), bits.alias("bits")
    )


def encode_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode high-cardinality columns with each category's smoothed mean electricity use in the training set."""
    inputs = Inputs(spark, data_dir)
    homes = _prepare_baseline_homes(inputs)
    encoded = encode_with_fitted_codes(
        homes, select_encodings(inputs.plan, homes, TARGET)
    )
    return encoded.select("bldg_id", "column_name", col("code").alias("encoded"))


def invariant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded feature's training range, flagging constant features as dropped."""
    inputs = Inputs(spark, data_dir)
    homes = _prepare_baseline_homes(inputs)
    return compute_training_ranges(homes, select_encodings(inputs.plan, homes))


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale numeric inputs, unclipped, to show how far hot-county homes fall outside the training range."""
    homes = prepare_study_homes(Inputs(spark, data_dir))
    return _unpivot_features(homes, fit_scaling(homes), "subset")


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year_range: str | None = None,
) -> DataFrame:
    """Fit, save and reload the feature steps, then use them to transform all baseline homes.

    The steps are always fitted on the current climate. Set ``year_range`` to apply them to a future period's climate.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    prepared, climate = run_concurrently(
        spark, lambda: _prepare_baseline_homes(inputs), lambda: inputs.current_lookup
    )
    homes = weather.join_climate(prepared, climate)
    fit_steps(homes, inputs.plan).save(spark, output)
    if year_range is not None:
        homes = weather.join_climate(
            prepared.withColumn("year_range", lit(year_range)), inputs.future_lookup
        )
    return _unpivot_features(homes, FeatureSteps.load(spark, output))


def climate_feature_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the housing stock's feature drift from the training range for the current and future climate periods.

    The preparation, climate lookup and encoding stages are fitted on the current climate and saved as one Spark ML
    pipeline that accepts raw homes. The pipeline is reloaded once and applied to each period.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    store_climates(inputs.current_climate, inputs.future_climate, f"{output}/climates")
    stages = [
        PrepareHomes(columnPlan=inputs.plan.to_json()),
        AttachClimate(climateDir=f"{output}/climates"),
        EncodeFeatures(
            columnPlan=inputs.plan.to_json(), labelCol="label_kwh", fillNulls=False
        ),
    ]
    training = with_label(
        inputs.baseline(), "out_electricity_kwh", clipped=False
    ).filter(is_training())
    Pipeline(stages=stages).fit(training).write().overwrite().save(
        f"{output}/feature_pipeline"
    )
    pipeline = PipelineModel.load(f"{output}/feature_pipeline")
    _, climate_stage, encoding_stage = pipeline.stages

    def explode_period_features(period: str) -> DataFrame:
        homes = pipeline.transform(inputs.baseline(), {climate_stage.yearRange: period})
        exploded = posexplode_outer(vector_to_array("features")).alias(
            "position", "scaled"
        )
        return homes.select(lit(period).alias("year_range"), exploded)

    scaled = when(~isnan("scaled"), col("scaled"))
    agg_funcs = {"min": F.min, "mean": avg, "max": F.max}
    drift = (
        union_all(
            map_concurrently(
                spark, (CURRENT_PERIOD, *PERIODS), explode_period_features
            ).values()
        )
        .groupBy("year_range", "position")
        .agg(
            count(scaled).alias("n_values"),
            count_if(scaled.isNull()).alias("n_null"),
            *(
                F.round(agg_func(scaled), 9).alias(f"{name}_scaled")
                for name, agg_func in agg_funcs.items()
            ),
            count_if(scaled < -RANGE_TOLERANCE).alias("n_below"),
            count_if(scaled > 1 + RANGE_TOLERANCE).alias("n_above"),
        )
    )
    feature_names = [feature.name for feature in encoding_stage.steps.features]
    return write_table(
        map_positions_to_names(drift, feature_names, "feature"),
        f"{output}/feature_drift",
    )
