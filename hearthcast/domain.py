"""Domain constants for the building-stock data: releases, periods, fuels and field names."""

OLD_RELEASE = "2022_1"
NEW_RELEASE = "2024_1"
RELEASES = (OLD_RELEASE, NEW_RELEASE)

PERIODS = ("1980-1999", "2000-2019", "2020-2039", "2040-2059", "2060-2079", "2080-2099")

ELECTRICITY = "electricity"
OTHER_FUEL = "other_fuel"
FUELS = (ELECTRICITY, OTHER_FUEL)
THERMS_PER_KWH = 0.0341214116

BASELINE_NAME = "Baseline"

# States for which there are no climate projections.
UNSUPPORTED_STATES = ("AK", "HI", "PR")

LOCATION_FIELD = "in.county_and_puma"
COUNTY_FIELD = "in.county"
STATE_FIELD = "in.state"
OLD_DUCTS_FIELD = "in.ducts"

# Fields that the older release does not have.
NEW_RELEASE_FIELDS = (
    "in.duct_location",
    "in.household_has_tribal_persons",
    "in.duct_leakage_and_insulation",
    "in.clothes_washer_usage_level",
    "in.clothes_dryer_usage_level",
    "in.cooking_range_usage_level",
    "in.refrigerator_usage_level",
)

DEFAULT_SEED = 1


def baseline_code(release: str) -> str:
    """Return the baseline (no upgrade) measure code for a release."""
    return f"{release}_0"


def column_of(field: str) -> str:
    """Convert a field name to its column name, e.g. ``in.vintage`` to ``in_vintage``."""
    return "in_" + field.removeprefix("in.") if field.startswith("in.") else field


def field_of(column: str) -> str:
    """Convert an ``in_`` column name to its field name."""
    return "in." + column.removeprefix("in_")
