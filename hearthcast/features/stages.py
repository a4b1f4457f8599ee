"""Spark ML pipeline stages for data preparation, climate lookup and feature encoding, usable with any model."""

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from hearthcast.domain import NEW_RELEASE, PERIODS
from hearthcast.features.encoding import FeatureEncoder
from hearthcast.features.steps import FeatureSteps, fit_steps
from hearthcast.frames import input_columns
from hearthcast.functions.climate import WEATHER_FEATURES
from hearthcast.functions.text import quoted
from hearthcast.operators import weather
from hearthcast.operators.column_plan import ColumnPlan
from hearthcast.operators.homes import TRAIN, prepare_release
from hearthcast.sources.storage import write_table

CURRENT_PERIOD = "current"
_CLIMATE_SCHEMA = "gisjoin string, year_range string, " + ", ".join(
    f"{name} double" for name in WEATHER_FEATURES
)


def store_climates(current_df: DataFrame, future_df: DataFrame, path: str) -> None:
    """Write current and future county climates, partitioned by period, for ``AttachClimate`` to read."""
    columns = ["gisjoin", "year_range", *WEATHER_FEATURES]
    current_period_df = current_df.withColumn("year_range", lit(CURRENT_PERIOD))
    write_table(
        current_period_df.select(*columns).union(future_df.select(*columns)),
        path,
        ("year_range",),
    )


class _HasFeaturePlan(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Mixin that persists the column plan with the stage, so changes to the plan table don't affect saved pipelines."""

    columnPlan = Param(
        Params._dummy(), "columnPlan", "the column plan, as its to_json gives it"
    )

    def _plan(self) -> ColumnPlan:
        return ColumnPlan.from_json(self.getOrDefault(self.columnPlan))


class _EncoderParams(HasFeaturesCol):
    fillNulls = Param(
        Params._dummy(),
        "fillNulls",
        "whether a null feature is its training mean rather than NaN",
    )

    def __init__(self):
        super().__init__()
        self._setDefault(fillNulls=True)


class PrepareHomes(Transformer, _HasFeaturePlan):
    """Replace a release's raw ``in_`` columns with the column plan's model inputs; other columns pass through."""

    release = Param(Params._dummy(), "release", "the release that the homes come from")

    def __init__(self, **params):
        super().__init__()
        self._setDefault(release=NEW_RELEASE)
        self._set(**params)

    def _transform(self, homes: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in homes.columns if name not in input_columns(homes)
        ]
        return prepare_release(
            homes,
            self.getOrDefault(self.release),
            self._plan(),
            [*passthrough_cols, "in_county"],
        )


class AttachClimate(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Join county climate features. Set ``yearRange`` to run a fitted pipeline under a future climate."""

    climateDir = Param(
        Params._dummy(), "climateDir", "the folder that store_climates wrote"
    )
    yearRange = Param(
        Params._dummy(),
        "yearRange",
        f"a period, or {CURRENT_PERIOD!r} for today's typical year",
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(yearRange=CURRENT_PERIOD)
        self._set(**params)

    def _transform(self, homes: DataFrame) -> DataFrame:
        period = self.getOrDefault(self.yearRange)
        if period not in (CURRENT_PERIOD, *PERIODS):
            raise ValueError(
                f"yearRange must be {CURRENT_PERIOD!r} or one of {PERIODS}, not {period!r}"
            )
        climate_df = homes.sparkSession.read.schema(_CLIMATE_SCHEMA).parquet(
            self.getOrDefault(self.climateDir)
        )
        climate_df = climate_df.filter(col("year_range") == period)
        return weather.join_climate(
            homes, weather.build_climate_lookup(climate_df.drop("year_range"))
        )


class EncodeFeatures(Estimator, _HasFeaturePlan, _EncoderParams, HasLabelCol):
    """Fit encoders and scaling on prepared homes, treating every input row as training data."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, homes: DataFrame) -> "EncodeFeaturesModel":
        train_df = homes.withColumns(
            {"label_kwh": col(self.getLabelCol()), "subset": lit(TRAIN)}
        )
        return self._copyValues(EncodeFeaturesModel(fit_steps(train_df, self._plan())))


class EncodeFeaturesModel(
    Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable
):
    """Add the vector of scaled features, in the order of ``steps.features``."""

    def __init__(self, steps: FeatureSteps | None = None):
        super().__init__()
        self.steps = steps

    def _transform(self, homes: DataFrame) -> DataFrame:
        encoder = FeatureEncoder([self.steps])
        scaled = encoder.scaled(self.getOrDefault(self.fillNulls))
        feature_values = transform(
            scaled, lambda value: coalesce(value, lit(float("nan")))
        )
        vector = array_to_vector(feature_values).alias(self.getFeaturesCol())
        return encoder.with_codes(homes).select(*map(quoted, homes.columns), vector)

    def write(self) -> DefaultParamsWriter:
        return _StepsWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StepsReader(cls)


class _StepsWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.steps.save(self.sparkSession, path)


class _StepsReader(DefaultParamsReader):
    def load(self, path: str) -> EncodeFeaturesModel:
        model = super().load(path)
        model.steps = FeatureSteps.load(self.sparkSession, path)
        return model
