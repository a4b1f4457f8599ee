"""Energy use, energy and dollar savings, and payback periods computed directly from simulation results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile_approx, stddev_samp, when

from hearthcast.frames import union_releases
from hearthcast.functions.numbers import unpivot_fuels
from hearthcast.operators import savings
from hearthcast.operators.quartiles import QUARTILES, quartile_band
from hearthcast.operators.rates import with_tariffs
from hearthcast.operators.requests import filter_accepted
from hearthcast.operators.sizing import get_max_group_size
from hearthcast.plans.inputs import Inputs
from hearthcast.session import run_concurrently

# The relative rank error of an approximate quartile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def _load_simulated_savings(inputs: Inputs) -> DataFrame:
    return savings.simulated_savings(inputs.homes_by_release(), inputs.rules)


def _load_priced_savings(inputs: Inputs) -> DataFrame:
    return savings.priced_savings(
        *run_concurrently(
            inputs.spark, lambda: _load_simulated_savings(inputs), lambda: inputs.rates
        )
    )


def _max_homes_per_location(inputs: Inputs, place: str) -> int:
    """Return the maximum row count per measure and location, an upper bound that avoids loading rules or rates."""
    return get_max_group_size(
        union_releases(inputs.homes_by_release()), ["measure_code", place]
    )


def _compute_county_quartiles(inputs: Inputs) -> DataFrame:
    priced_savings, max_group_size = run_concurrently(
        inputs.spark,
        lambda: _load_priced_savings(inputs),
        lambda: _max_homes_per_location(inputs, "in_county"),
    )
    valid_savings = priced_savings.dropna(subset=["in_county", "dollars"])
    return quartile_band(
        valid_savings, ["measure_id", "in_county"], "dollars", largest=max_group_size
    )


def home_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each baseline home to its state's rates for electricity and for the home's heating fuel."""
    inputs = Inputs(spark, data_dir)
    homes = with_tariffs(union_releases(inputs.baseline_by_release()), inputs.rates)
    return homes.select(
        "release_code", "bldg_id", "in_state", "electricity_per_kwh", "fuel_per_therm"
    )


def baseline_use_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total, mean, standard deviation and quartiles of baseline energy use per county and fuel."""
    homes = Inputs(spark, data_dir).baseline().dropna(subset="in_county")
    therms = savings.other_fuel_therms("out_site_energy_kwh", "out_electricity_kwh")
    usage = homes.select(
        "in_county", unpivot_fuels(col("out_electricity_kwh"), therms, "use")
    ).dropna(subset="use")
    aggs = [
        F.sum("use").alias("total_use"),
        avg("use").alias("mean_use"),
        stddev_samp("use").alias("std_use"),
    ]
    return quartile_band(
        usage,
        ["in_county", "fuel"],
        "use",
        aggs,
        get_max_group_size(homes, ["in_county"]),
    )


def measure_savings_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upgrade's energy savings quartiles per state and fuel, over applicable homes only."""
    inputs = Inputs(spark, data_dir)
    kwh, therms = (
        when(col("applies"), col(name))
        for name in ("electricity_kwh", "other_fuel_therms")
    )
    fuel_savings = _load_simulated_savings(inputs).select(
        "measure_id", "in_state", unpivot_fuels(kwh, therms, "saved")
    )
    return quartile_band(
        fuel_savings,
        ["measure_id", "in_state", "fuel"],
        "saved",
        largest=_max_homes_per_location(inputs, "in_state"),
    )


def home_dollar_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each applicable upgrade's simulated energy savings to dollars using the home's utility rates."""
    return _load_priced_savings(Inputs(spark, data_dir))


def dollar_savings_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and interquartile range of each upgrade's annual dollar savings per county."""
    return _compute_county_quartiles(Inputs(spark, data_dir))


def dollar_savings_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each upgrade's nationwide dollar savings quartiles in one pass, with mergeable sketches."""
    approx_quartiles = percentile_approx(
        "dollars", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    return (
        _load_priced_savings(Inputs(spark, data_dir))
        .dropna(subset="dollars")
        .groupBy("measure_id")
        .agg(
            count("*").alias("n"),
            avg("dollars").alias("mean_dollars"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
        )
    )


def request_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payback periods in years from user-supplied costs and county-level dollar savings."""
    inputs = Inputs(spark, data_dir)
    requests, county_quartiles = run_concurrently(
        spark, lambda: inputs.requests, lambda: _compute_county_quartiles(inputs)
    )
    return savings.county_payback(
        filter_accepted(requests), inputs.rules, county_quartiles
    )
