"""Regression metrics as aggregate expressions over label and prediction columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, log1p, try_divide, var_pop, when

from hearthcast.functions.numbers import clip_at_zero


def mean_squared_error(label: Column, prediction: Column) -> Column:
    error = label - prediction
    return avg(error * error)


def mean_squared_log_error(label: Column, prediction: Column) -> Column:
    """Compute the mean squared log error, clipping negative labels and predictions to 0."""
    return mean_squared_error(
        log1p(clip_at_zero(label)), log1p(clip_at_zero(prediction))
    )


def r_squared(label: Column, prediction: Column) -> Column:
    """Compute the coefficient of determination, or null if the labels are constant."""
    unexplained_ratio = try_divide(
        mean_squared_error(label, prediction), var_pop(label)
    )
    return when(F.min(label) < F.max(label), 1 - unexplained_ratio)
