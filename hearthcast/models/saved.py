"""Model persistence and batch inference on prepared homes."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from hearthcast.domain import FUELS, THERMS_PER_KWH
from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import FeatureSteps
from hearthcast.functions.text import remap_sql
from hearthcast.models.regressors import (
    MODEL_FILE,
    PREDICTION,
    Regressor,
    load_regressor,
    save_regressor,
    with_feature_vectors,
)
from hearthcast.session import map_concurrently
from hearthcast.sources.storage import exists, read_text

INDEX_FILE = "models.json"
SCORES_FILE = "scores.csv"
SEARCH_FILE = "search_results.csv"
PREDICTION_COLUMNS = ("electricity_kwh", "other_fuel_therms")


class ModelNotFoundError(FileNotFoundError):
    """Raised when loading models from a folder with no completed training run."""


def _require_file(spark: SparkSession, folder: str, filename: str) -> None:
    if not exists(spark, f"{folder}/{filename}"):
        raise ModelNotFoundError(
            f"{folder} has no {filename}; run the training job with this output folder first"
        )


@dataclass(frozen=True)
class FittedModel:
    """Feature preprocessing steps and the regressor trained on their output."""

    steps: FeatureSteps
    regressor: Regressor

    def with_features(self, homes_df: DataFrame) -> DataFrame:
        """Add the ``scaled`` feature array to prepared homes."""
        encoder = FeatureEncoder([self.steps])
        scaled_df = encoder.with_codes(homes_df).withColumn(
            "scaled", encoder.scaled(fill_nulls=True)
        )
        return scaled_df.drop("codes", "features")

    def transform(self, homes_df: DataFrame) -> DataFrame:
        """Add ``predicted_kwh`` to prepared homes."""
        return self.regressor.transform(self.with_features(homes_df)).drop("scaled")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.steps.save(spark, folder)
        save_regressor(spark, self.regressor, folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, steps_folder: str | None = None
    ) -> "FittedModel":
        """Load a saved model. Pass ``steps_folder`` to use feature steps shared by several models."""
        _require_file(spark, folder, MODEL_FILE)
        return cls(
            FeatureSteps.load(spark, steps_folder or folder),
            load_regressor(spark, folder),
        )


def model_folder(folder: str, measure_code: str, fuel: str) -> str:
    return f"{folder}/{quote(measure_code, safe='').replace('.', '%2E')}/{fuel}"


class MeasureModels:
    """The gradient-boosted tree models from a training run, keyed by measure code and fuel.

    Spark ML broadcasts each model once per executor. Model size is bounded by tree count and depth, not data volume.
    """

    def __init__(self, models: Mapping[tuple[str, str], FittedModel]):
        self._numbers = {key: model_no for model_no, key in enumerate(models)}
        self._encoder = FeatureEncoder([model.steps for model in models.values()])
        self._trees = [
            (fuel, model.regressor.trees.setPredictionCol(f"_kwh_{model_no}"))
            for model_no, ((_, fuel), model) in enumerate(models.items())
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, measure_code: str | None = None
    ) -> "MeasureModels":
        _require_file(spark, folder, INDEX_FILE)
        index = json.loads(read_text(spark, f"{folder}/{INDEX_FILE}"))
        keys = [(code, fuel) for code, fuel in index if measure_code in (None, code)]
        return cls(
            map_concurrently(
                spark,
                keys,
                lambda key: FittedModel.load(spark, model_folder(folder, *key)),
            )
        )

    def with_word_places(self, homes_df: DataFrame) -> DataFrame:
        """Index the string inputs of prepared homes before the rows are expanded per measure or period."""
        return self._encoder.with_word_places(homes_df)

    def with_kwh(self, homes_df: DataFrame, fuel: str | None = None) -> DataFrame:
        """Add ``predicted_kwh`` using the model for each row's ``measure_code`` and ``fuel``, or null if there is none.

        The ``fuel`` argument, if given, is used instead of the column. The optimizer collapses all models into a
        single CASE WHEN expression, so each row evaluates only its own model.
        """
        if fuel:
            model_nos = {
                code: model_no
                for (code, model_fuel), model_no in self._numbers.items()
                if model_fuel == fuel
            }
        else:
            model_nos = {
                "/".join(key): model_no for key, model_no in self._numbers.items()
            }
        key_expr = "measure_code" if fuel else "concat(measure_code, '/', fuel)"
        homes_df = homes_df.withColumn(
            "model_no", expr(remap_sql(key_expr, model_nos)).cast("int")
        )
        scaled = self._encoder.scaled(True, "model_no", among=list(model_nos.values()))
        homes_df = self._encoder.with_codes(homes_df, "model_no").withColumn(
            "scaled", scaled
        )
        homes_df = with_feature_vectors(homes_df)
        kwh = when(col("model_no").isNull(), lit(None).cast("double"))
        temp_cols = ["model_no", "codes", "scaled", "features"]
        for model_no, (model_fuel, model) in enumerate(self._trees):
            if fuel in (None, model_fuel):
                temp_cols.append(model.getPredictionCol())
                homes_df = model.transform(homes_df)
                kwh = kwh.when(col("model_no") == model_no, col(temp_cols[-1]))
        return homes_df.withColumn(PREDICTION, kwh).drop(*temp_cols)

    def predict(self, homes_df: DataFrame) -> DataFrame:
        """Add ``electricity_kwh`` and ``other_fuel_therms`` to prepared homes with weather and a ``measure_code``."""
        for fuel in FUELS:
            homes_df = self.with_kwh(homes_df, fuel).withColumnRenamed(
                PREDICTION, f"{fuel}_kwh"
            )
        return homes_df.withColumn(
            "other_fuel_therms", col("other_fuel_kwh") * THERMS_PER_KWH
        )
