"""Test jobs on small inline datasets against hand-calculated results. All data is synthetic."""

import json
import time
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame

from hearthcast.plans import features, homes, lookups, savings
from tests.helpers import copy_tables_with_changes

COUNTY, PLACE = "G8000010", "G8000010, G80000107"
BODY = {"geoid": "8000107", "year_range": "2040-2059"}
PRICES = [
    {"fuel": "electricity", "state_name": "Aland", "price": 0.2},
    {
        "fuel": "natural_gas",
        "sourcekey": "RG7710AA5",
        "series_title": "Aland Price of gas",
        "price": 20.74,
    },
    {"fuel": "fuel_oil", "sourcekey": "K_SAA_GAL", "price": 4.2},
]


@pytest.fixture
def tables(small_dir, tmp_path):
    """Return a factory that copies the input tables, overriding the named tables with the given rows."""

    def override_tables(**rows_by_table: list[dict]) -> str:
        return copy_tables_with_changes(
            small_dir,
            tmp_path,
            **{name: lambda _, rows=rows: rows for name, rows in rows_by_table.items()},
        )

    return override_tables


def make_baseline_homes(**columns: list) -> list[dict]:
    """Build baseline home rows from per-column value lists, with bldg_id starting at 1."""
    defaults = {"measure_code": "2024_1_0", "in_state": "AA"}
    return [
        defaults | {"bldg_id": bldg_id, **dict(zip(columns, row))}
        for bldg_id, row in enumerate(zip(*columns.values()), start=1)
    ]


def make_requests(*bodies: str | None, **extra_fields: object) -> list[dict]:
    sent_at = datetime(2025, 5, 1, tzinfo=UTC)
    return [
        {
            "request_id": request_id,
            "sent_at": sent_at,
            "request_json": body,
            **extra_fields,
        }
        for request_id, body in enumerate(bodies)
    ]


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    assert [tuple(row) for row in df.orderBy(*df.columns).collect()] == list(
        map(pytest.approx, expected)
    )


def collect_columns(df: DataFrame) -> dict[str, list]:
    return df.orderBy("bldg_id").toArrow().to_pydict()


def collect_codes_by_column(df: DataFrame, value_col: str) -> dict[str, list]:
    return (
        df.orderBy("bldg_id")
        .toPandas()
        .groupby("column_name")[value_col]
        .agg(list)
        .to_dict()
    )


def test_utility_rates(spark, tmp_path):
    series_header = "sourcekey,series_title,price\n"
    csv_by_fuel = {
        "electricity": "state_name,price\nAland,0.1\nAland,0.1\nAland,0.3\nBland ,0.8\n",
        "natural_gas": f"{series_header}RG7710AA5,Aland Price of gas,20.74\nRG7710BB5,Bland Price of gas,\n",
        "fuel_oil": f"{series_header}K_SBB_GAL,Oil,4.2\nshort,Oil,1.4\n",
        "propane": series_header,
    }
    for fuel, csv_text in csv_by_fuel.items():
        (tmp_path / f"{fuel}.csv").write_text(csv_text)
    expected = [("AA", 0.2, 2.0, 2.0, None, 2), ("BB", 0.4, 2.0, 3.0, None, 3)]
    assert_rows(lookups.build_utility_rates(spark, str(tmp_path)), expected)


def test_homes_prepare_parses_and_drops_raw_columns(spark, tables):
    raw_homes = make_baseline_homes(
        in_duct_leakage_and_insulation=["20% Leakage, R-4", "None", None],
        in_insulation_wall=["Block, 8-in Filled, R-7", "Brick,R-11", None],
        in_hvac_heating_efficiency=["Furnace, 79%", "Shared", None],
        in_orientation=["North", "south ", None],
        in_bedrooms=["03", "None", "6+"],
        in_geometry_building_number_units_mf=["None", "1234567890", "12"],
    )
    expected = {
        "in_duct_leakage": ["20% Leakage", "None", None],
        "in_duct_insulation": ["R-4", "None", "None"],
        "in_wall_type": ["Block", "Brick", None],
        "in_wall_insulation_rating": ["R-7", "Brick,R-11", None],
        "in_hvac_heating_efficiency": ["Furnace", "Shared", None],
        "in_orientation_eastness": ["North", "south ", None],
        "in_bedrooms": [3, None, None],
        "in_geometry_building_number_units_mf": [0, None, 12],
    }
    actual = collect_columns(homes.homes_prepare(spark, tables(homes_2024=raw_homes)))
    assert {name: actual[name] for name in expected} == expected
    assert actual.keys().isdisjoint(
        {"in_income", "in_orientation", "in_insulation_wall"}
    )


def test_homes_harmonise_maps_2022_release_to_2024_schema(spark, tables):
    raw_homes = make_baseline_homes(
        in_usage_level=["Low", "High", "high"],
        in_clothes_dryer=["Gas, 80% Usage", "None", None],
        in_refrigerator=["Grade B, 95% Usage", "Grade C,x", "None"],
        in_ducts=["10% Leakage, R-8", None, "None"],
    )
    expected = {
        "in_clothes_dryer": ["Gas", "None", None],
        "in_clothes_dryer_usage_level": ["80% Usage", "120% Usage", None],
        "in_refrigerator": ["Grade B", "Grade C,x", "None"],
        "in_refrigerator_usage_level": ["95% Usage", "105% Usage", None],
        "in_duct_leakage_and_insulation": ["10% Leakage, R-8", None, "None"],
    }
    actual = collect_columns(homes.homes_harmonise(spark, tables(homes_2022=raw_homes)))
    assert {
        name: actual[name] for name in expected
    } == expected and "in_ducts" not in actual


def test_ordinal_binary_and_target_mean_encoding(spark, tables):
    """Home 4 is in the test split and home 6 has no label, so the training labels are 10, 20, 60 and 30."""
    data_dir = tables(
        homes_2024=make_baseline_homes(
            out_electricity_kwh=[10.0, 20.0, 60.0, 999.0, 30.0, None],
            in_climate_zone=["Cold", "Hot", "hot", None, "Mixed", "Cool"],
            in_duct_leakage_and_insulation=[
                "30% Leakage, R-6",
                "None",
                None,
                "0% Leakage, Uninsulated",
                "x",
                "x",
            ],
            in_orientation=["North", "East", "Southwest", "None", "Up", None],
            in_lighting=["Tube", None, "Diode", "Candle", "Bulb", "Tube"],
            in_windows=["Single", "Single", "Double", "Single", None, "Triple"],
        )
    )
    ordinal_codes = collect_codes_by_column(
        features.encode_ordinal(spark, data_dir), "code"
    )
    assert ordinal_codes["in_climate_zone"] == [1, 5, -1, -2, 3, 2]
    assert ordinal_codes["in_duct_leakage"] == [30, -10, -2, 0, -1, -1]
    assert ordinal_codes["in_duct_insulation"] == [6, -1, -1, 0, -1, -1]
    assert ordinal_codes["in_orientation_northness"] == [4, 2, 1, 2, -1, -2]
    assert ordinal_codes["in_orientation_eastness"] == [2, 4, 1, 2, -1, -2]
    binary_df = features.encode_binary(spark, data_dir)
    assert collect_codes_by_column(binary_df, "code")["in_lighting"] == [
        1,
        2,
        3,
        0,
        4,
        1,
    ]
    assert collect_codes_by_column(binary_df, "bits")["in_lighting"] == [
        "001",
        "010",
        "011",
        "000",
        "100",
        "001",
    ]
    assert collect_codes_by_column(
        features.encode_target_mean(spark, data_dir), "encoded"
    )["in_windows"] == [20, 20, 30, 20, 30, 30]


def test_home_tariffs(spark, tables):
    fuels = ["Natural Gas", "Fuel Oil", "Propane", "natural gas", None, "Natural Gas"]
    raw_homes = make_baseline_homes(in_heating_fuel=fuels, in_state=["AA"] * 5 + ["ZZ"])
    tariffs_df = savings.home_tariffs(
        spark, tables(homes_2024=raw_homes, homes_2022=[], fuel_prices=PRICES)
    )
    assert_rows(
        tariffs_df,
        [
            ("2024_1", bldg_id, "AA", 0.2, rate)
            for bldg_id, rate in enumerate([2.0, 3.0, None, 0.0, 0.0], start=1)
        ],
    )


def test_request_payback(spark, tables):
    """At $0.20 per kWh, homes with "Bulb" lighting save $20, $40 and $100, giving quartiles of $30, $40 and $70."""
    measure_code = "2024_1_9"
    kwh_savings = [100.0, 200.0, 500.0, 9_999.0]
    raw_homes = make_baseline_homes(
        measure_code=[measure_code] * 4,
        in_county=[COUNTY] * 4,
        in_lighting=["Bulb", "Bulb", "Bulb", "Diode"],
        out_electricity_kwh_savings=kwh_savings,
        out_site_energy_kwh_savings=kwh_savings,
    )
    upgrade_join_keys = {"measure_info_file": "lamps.yml", "upgrade_name": "Lamps"}
    measure = upgrade_join_keys | {
        "measure_id": 9,
        "measure_name": "Lamps",
        "measure_code": measure_code,
        "release_code": "2024_1",
    }
    cost_entries = [
        (measure_code, 1),
        (measure_code, 120),
        (measure_code, None),
        ("unknown", 5),
    ]
    costs = [
        {"measure_code": code, "dollars": dollars} for code, dollars in cost_entries
    ]
    data_dir = tables(
        homes_2024=raw_homes,
        homes_2022=[],
        fuel_prices=PRICES,
        measure_list=[measure],
        upgrade_rules=[
            upgrade_join_keys
            | {
                "block_no": 1,
                "block_json": '{"options":[{"apply_logic":"Lighting|Bulb"}]}',
            }
        ],
        estimate_requests=make_requests(json.dumps(BODY), "{}", measure_costs=costs),
    )
    assert_rows(
        savings.request_payback(spark, data_dir), [(0, 9, 120.0, 40.0, 3.0, 4.0, 12.0)]
    )
