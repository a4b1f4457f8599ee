"""Compute utility rates by state and join them to homes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    map_from_entries,
    struct,
    substring,
    when,
)

from hearthcast.frames import string_array
from hearthcast.functions.text import before

# Maps each fuel to its rate column and conversion factor: kWh or therms per pricing unit
# (a kWh, a thousand cubic feet of gas, a gallon of oil or propane).
RATE_COLUMNS = {
    "electricity": ("electricity_per_kwh", 1.0),
    "natural_gas": ("gas_per_therm", 10.37),
    "fuel_oil": ("oil_per_therm", 1.4),
    "propane": ("propane_per_therm", 0.915),
}

# Heating fuels with a per-therm rate. Other heating fuels incur only electricity costs.
HEATING_FUEL_RATES = {
    "Natural Gas": "gas_per_therm",
    "Fuel Oil": "oil_per_therm",
    "Propane": "propane_per_therm",
}


def with_state_code(prices: DataFrame) -> DataFrame:
    """Deduplicate prices and add the two-character ``state_code``, or null if it cannot be resolved.

    Gas, oil and propane codes are parsed from the source key. Electricity rows have only state names,
    which are mapped to codes using the gas series titles.
    """
    fuel = col("fuel")
    source_key = col("sourcekey")
    parsed_code = when(
        (fuel == "natural_gas") & (length(source_key) >= 3),
        substring(source_key, -3, 2),
    ).when(
        fuel.isin("fuel_oil", "propane") & (length(source_key) >= 6),
        substring(source_key, -6, 2),
    )
    state_code_lookup = (
        prices.filter(fuel == "natural_gas")
        .groupBy(before("series_title", " Price ").alias("state_name"))
        .agg(F.min(parsed_code).alias("named_code"))
    )
    state_code = when(fuel == "electricity", col("named_code")).otherwise(parsed_code)
    return (
        prices.filter(fuel.isin(*RATE_COLUMNS))
        .distinct()
        .join(state_code_lookup, "state_name", "left")
        .select(*prices.columns, state_code.alias("state_code"))
    )


def utility_rates(prices: DataFrame) -> DataFrame:
    """Return one row of fuel rates per state, imputing missing prices with the fuel's overall mean."""
    prices_with_state = with_state_code(prices)
    state_means = prices_with_state.groupBy("state_code", "fuel").agg(
        avg("price").alias("own")
    )
    overall_means = prices.distinct().groupBy("fuel").agg(avg("price").alias("overall"))
    state_prices = (
        state_means.filter(col("state_code").isNotNull())
        .groupBy("state_code")
        .agg(map_from_entries(collect_list(struct("fuel", "own"))).alias("own"))
        .withColumn("fuel", explode(string_array(RATE_COLUMNS)))
        .withColumn("own", col("own")[col("fuel")])
    )
    rate_exprs = [
        (
            F.max(when(col("fuel") == fuel, coalesce("own", "overall")))
            / conversion_factor
        ).alias(column)
        for fuel, (column, conversion_factor) in RATE_COLUMNS.items()
    ]
    n_filled = count_if(col("own").isNull()).cast("int").alias("n_filled")
    return (
        state_prices.join(overall_means, "fuel", "left")
        .groupBy("state_code")
        .agg(*rate_exprs, n_filled)
    )


def with_tariffs(homes: DataFrame, rates: DataFrame, how: str = "inner") -> DataFrame:
    """Add ``electricity_per_kwh``, ``fuel_per_therm`` (for the home's heating fuel) and ``has_rates``.

    Homes in states without rates are dropped unless ``how`` is "left".
    """
    fuel_rate = lit(0.0)
    for heating_fuel, column in HEATING_FUEL_RATES.items():
        fuel_rate = when(col("in_heating_fuel") == heating_fuel, col(column)).otherwise(
            fuel_rate
        )
    has_rates = col("state_code").isNotNull()
    return (
        homes.join(rates, col("in_state") == col("state_code"), how)
        .withColumns(
            {"fuel_per_therm": when(has_rates, fuel_rate), "has_rates": has_rates}
        )
        .drop("state_code", "n_filled", *HEATING_FUEL_RATES.values())
    )
