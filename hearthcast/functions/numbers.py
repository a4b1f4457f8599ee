"""Helpers for numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, lit, struct, when

from hearthcast.domain import ELECTRICITY, OTHER_FUEL


def clip_at_zero(value: Column | str) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves nulls."""
    value = col(value) if isinstance(value, str) else value
    return when(value < 0, 0.0).otherwise(value)


def unpivot_fuels(electricity: Column, other_fuel: Column, value_name: str) -> Column:
    """Unpivot the two fuel values into one row per fuel type, with columns ``fuel`` and ``value_name``."""
    pairs = ((ELECTRICITY, electricity), (OTHER_FUEL, other_fuel))
    return inline(
        array(
            *(
                struct(lit(fuel).alias("fuel"), value.alias(value_name))
                for fuel, value in pairs
            )
        )
    )
