"""Preprocessing of simulated homes: schema harmonisation, feature derivation, labelling and train/test splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    get,
    lit,
    split,
    substring_index,
    when,
)

from hearthcast.domain import BASELINE_NAME, OLD_RELEASE
from hearthcast.frames import input_columns
from hearthcast.functions.numbers import clip_at_zero, unpivot_fuels
from hearthcast.functions.randomness import uniform
from hearthcast.functions.text import before, quoted, remap, whole_number
from hearthcast.operators.column_plan import ColumnPlan

HOME_KEY = ("bldg_id", "measure_code")
TRAIN, TEST, HOT = "train", "test", "hot"
SUBSETS = (TRAIN, TEST, HOT)

# Map the older release's household usage level to per-appliance usage levels.
APPLIANCE_USAGE = {"Low": "80% Usage", "Medium": "100% Usage", "High": "120% Usage"}
REFRIGERATOR_USAGE = {"Low": "95% Usage", "Medium": "100% Usage", "High": "105% Usage"}
USAGE_BY_APPLIANCE = {
    "in_clothes_washer": APPLIANCE_USAGE,
    "in_clothes_dryer": APPLIANCE_USAGE,
    "in_cooking_range": APPLIANCE_USAGE,
    "in_refrigerator": REFRIGERATOR_USAGE,
}


def harmonise_old_release(old_homes: DataFrame) -> DataFrame:
    """Convert homes from the older release to the newer release's schema."""
    if "in_usage_level" not in old_homes.columns:
        old_homes = old_homes.withColumn("in_usage_level", lit(None).cast("string"))
    appliances = {
        name: before(name, ", ")
        for name in USAGE_BY_APPLIANCE
        if name in old_homes.columns
    }
    usage = {
        f"{name}_usage_level": remap("in_usage_level", levels)
        for name, levels in USAGE_BY_APPLIANCE.items()
    }
    return old_homes.withColumns(appliances | usage).withColumnRenamed(
        "in_ducts", "in_duct_leakage_and_insulation"
    )


def _derive_model_inputs(name: str) -> dict[str, Column]:
    """Return the model input expressions derived from a raw column, keyed by output name."""
    raw = expr(quoted(name))
    match name:
        case "in_duct_leakage_and_insulation":
            insulation = coalesce(get(split(raw, ", "), 1), lit("None"))
            return {
                "in_duct_leakage": before(raw, ", "),
                "in_duct_insulation": insulation,
            }
        case "in_insulation_wall":
            return {
                "in_wall_type": before(raw, ","),
                "in_wall_insulation_rating": substring_index(raw, ", ", -1),
            }
        case "in_orientation" | "in_pv_orientation":
            return {f"{name}_northness": raw, f"{name}_eastness": raw}
        case "in_hvac_heating_efficiency":
            return {name: before(raw, ",")}
        case "in_bedrooms" | "in_geometry_stories":
            return {name: whole_number(raw)}
        case (
            "in_geometry_building_number_units_mf"
            | "in_geometry_building_number_units_sfa"
        ):
            return {name: when(raw == "None", 0).otherwise(whole_number(raw))}
    return {name: raw}


def prepare(
    homes: DataFrame, plan: ColumnPlan, passthrough: Sequence[str] = HOME_KEY
) -> DataFrame:
    """Select the ``passthrough`` columns, then the model inputs sorted by name. Missing plan columns are skipped."""
    available = set(input_columns(homes))
    inputs = {}
    for column in plan.columns:
        if column in available:
            inputs |= _derive_model_inputs(column)
    passthrough_columns = [quoted(name) for name in passthrough if name not in inputs]
    return homes.select(
        *passthrough_columns, *(inputs[name].alias(name) for name in sorted(inputs))
    )


def prepare_release(
    homes: DataFrame,
    release: str,
    plan: ColumnPlan,
    passthrough: Sequence[str] = HOME_KEY,
) -> DataFrame:
    """Apply ``prepare`` to homes from either release, harmonising the older release first."""
    return prepare(
        harmonise_old_release(homes) if release == OLD_RELEASE else homes,
        plan,
        passthrough,
    )


def with_targets(
    homes: DataFrame, release: str, measure_rows: Sequence[Row]
) -> DataFrame:
    """Filter homes to the measures in ``measure_rows`` and unpivot by ``fuel``, with the label in ``target_kwh``.

    The label is energy use for the baseline and energy savings for an upgrade. Failed simulations are dropped.
    """
    code = col("measure_code")
    measures = [measure for measure in measure_rows if measure.release_code == release]
    is_baseline = code.isin(
        [
            measure.measure_code
            for measure in measures
            if measure.measure_name == BASELINE_NAME
        ]
    )

    def get_target(usage_column: str) -> Column:
        return when(is_baseline, col(usage_column)).otherwise(
            col(f"{usage_column}_savings")
        )

    electricity = get_target("out_electricity_kwh")
    all_fuels = get_target("out_site_energy_kwh")
    return (
        homes.filter(code.isin([measure.measure_code for measure in measures]))
        .select("*", unpivot_fuels(electricity, all_fuels - electricity, "target_kwh"))
        .dropna(subset="target_kwh")
    )


def split_by_id() -> Column:
    """Return the fixed train/test split shared by all model jobs: IDs divisible by 4 go to the test set."""
    return when(col("bldg_id") % 4 == 0, TEST).otherwise(TRAIN)


def split_by_hash(
    seed: int, key_columns: Sequence[str], test_fraction: float = 0.25
) -> Column:
    """Return a reproducible random train/test split based on a hash of the key columns."""
    return when(uniform(seed, *key_columns) < test_fraction, TEST).otherwise(TRAIN)


def is_training() -> Column:
    return col("subset") == TRAIN


def with_label(homes: DataFrame, target_column: str, clipped: bool) -> DataFrame:
    """Drop homes with a null target, then add ``label_kwh`` (optionally clipped at zero) and ``subset``."""
    label = clip_at_zero(target_column) if clipped else col(target_column)
    return homes.filter(col(target_column).isNotNull()).withColumns(
        {"label_kwh": label, "subset": split_by_id()}
    )


def hold_out_counties(labelled: DataFrame, hot_counties: DataFrame) -> DataFrame:
    """Assign homes in the given top-k counties (``in_county``) to the "hot" holdout subset."""
    holdout = broadcast(hot_counties.select("in_county", lit(HOT).alias("held_out")))
    flagged = labelled.join(holdout, "in_county", "left")
    return flagged.withColumn("subset", coalesce("held_out", "subset")).drop("held_out")
