"""Build a copy of the input tables with edge-case rows added. All added rows are synthetic test data."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from hearthcast.domain import UNSUPPORTED_STATES
from hearthcast.sources.tables import HOME_TABLES, SCHEMAS

TABLES = (*HOME_TABLES.values(), *SCHEMAS)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "natural gas",
    "Propane ",
    "a|b",
    'say "hi", then\nleave',
    "O'Brien \\ ${x}",
    "Ünï😀",
    "￮",
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> str:
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    for add_edge_cases in (
        _homes,
        _add_weather_edge_cases,
        _add_trait_edge_cases,
        _add_rule_edge_cases,
        _requests,
        _add_settings_edge_cases,
    ):
        add_edge_cases(rows)
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name][::-1], table.schema),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


def _homes(rows: dict[str, list[dict]]) -> None:
    for homes in (rows["homes_2022"], rows["homes_2024"]):
        columns = [
            name for name in homes[0] if name.startswith("in_") and name != "in_state"
        ]
        for i, home in enumerate(homes):
            if i % 3 == 0:
                home[columns[i % len(columns)]] = None
            if i % 7 == 0:
                home[columns[i // 7 % len(columns)]] = EDGE_CASE_STRINGS[
                    i % len(EDGE_CASE_STRINGS)
                ]
            if i % 41 == 0:
                home["in_bedrooms"] = ["007", "3\n", "1234567890", "-1", "٣"][i % 5]
                home["out_electricity_kwh"] = None
            if i % 101 == 0:
                home["in_state"] = ["01", "", "tv"][i % 3]
            home["in_overhangs"] = None


def _add_weather_edge_cases(rows: dict[str, list[dict]]) -> None:
    supported_counties = {
        tract["county_gisjoin"]
        for tract in rows["tract_lookup"]
        if tract["state_code"] not in UNSUPPORTED_STATES
    }
    base_row = next(
        row for row in rows["weather_hours"] if row["gisjoin"] in supported_counties
    )
    for i, overrides in enumerate(
        [{"dry_bulb_c": -243.5}, {"humidity_pct": -5.0}, {"dry_bulb_c": None}], start=1
    ):
        rows["weather_hours"] += [
            base_row
            | overrides
            | {"date_time": base_row["date_time"] + timedelta(microseconds=i)}
        ] * 2

    county = max(supported_counties)
    code = f"{county[1:3]}{county[4:8]}1"
    valid_line = "2011,1,5,23,0,A,-2.3,-1.1e1,+60,1,0,0,0,0,0,0,0,0,0,0,130,2.3"
    malformed_lines = [
        "",
        valid_line[:30],
        valid_line + "\r",
        *(valid_line.replace("-2.3", text) for text in (" 2", "60.", "NaN")),
    ]
    early = datetime(2025, 2, 2, tzinfo=UTC)
    late = datetime(2025, 4, 2, tzinfo=UTC)
    files = [
        (f"future/ZZ/a/x_B{code}_1980_1999.epw", early, [valid_line]),
        (f"future/ZZ/b/x_B{code}_1980_1999.epw", late, malformed_lines),
        (f"future/ZZ/a/x_B{code}_2000_2019.epw", early, malformed_lines),
        (
            f"future/ZZ/_b 100%+é:/x_B{code}_2000_2019.epw",
            late,
            [valid_line, *malformed_lines, valid_line + ",1,2"],
        ),
        (f"future/ZZ/a/x_B{code}_2020_2039.epw", late, [valid_line]),
        (f"future/ZZ/b/x_B{code}_2020_2039.epw", late, [valid_line, valid_line]),
        (
            f"future/ZZ/a/x_B{code}_2100_2119.epw",
            late + timedelta(microseconds=1),
            [valid_line],
        ),
        (f"future/ZZ/b/x_B{code}_2100_2119.epw", late, [valid_line, valid_line]),
        (f"future/ZZ/a/x_B{code}_2040_2059.epw.bak", late, [valid_line]),
    ]
    for path, delivered_at, lines in files:
        file_metadata = {
            "file_path": path,
            "state_code": "ZZ",
            "delivered_at": delivered_at,
        }
        numbered_lines = [
            (3, valid_line),
            *((9 + 2 * i, text) for i, text in enumerate(lines)),
        ]
        rows["epw_lines"] += [
            file_metadata | {"line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]


def _add_trait_edge_cases(rows: dict[str, list[dict]]) -> None:
    files = {
        "Héat ÉTAGE.v2.tsv": [
            "Option=a\tnote\tOption=a\tOption= b ",
            "#",
            "",
            "1\tx\t2e0\t0.0\tsurplus",
            "9\tx\t9\t9",
        ],
        "Unusable.tsv": [
            "Dependency=Tenure\tOption=x\tOption=y",
            "a\t1\t-1",
            "a\t1\t1",
            "b\t1",
            '"\t.5\t1',
            "\t1\t3",
        ],
        "Self.tsv": ["Dependency=Self\tOption=x", "x\t1"],
        "Empty.tsv": [""],
        "Lighting.tsv": [
            "Dependency=Dimmer\tOption=Diode\tOption=Filament",
            "Yes\t1\t1",
            "No\t1\t3",
        ],
        "Dimmer.tsv": [
            "Dependency=Orientation\tOption=Yes\tOption=No",
            "North\t1\t1",
            "South\t1\t2",
        ],
        "Orientation.tsv": [
            "Dependency=Lighting\tOption=North\tOption=South",
            "Diode\t1\t1",
            "Filament\t1\t1",
        ],
    }
    # Lighting, Dimmer and Orientation form a dependency cycle in the older release; a known value at either end breaks it.
    retained_lines = [
        line
        for line in rows["trait_lines"]
        if line["release_code"] != "2022_1" or line["file_name"] not in files
    ]
    rows["trait_lines"] = retained_lines + [
        {
            "file_name": name,
            "release_code": "2022_1",
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    rows["trait_lines"].append(rows["trait_lines"][-1] | {"file_name": "Headless.tsv"})


def _add_rule_edge_cases(rows: dict[str, list[dict]]) -> None:
    conditions = [
        {"and": []},
        {"or": []},
        [],
        None,
        {"not": {"or": ["No Such Trait|x", "Tenure|Owner"]}},
        [
            ["Tenure|Owner", {"not": ["Lighting|Diode", "Usage Level|Low"]}],
            "Bedrooms|2",
        ],
        {
            "or": [
                "Windows|a|b",
                'Windows|say "hi", then\nleave',
                "Misc::Rain Tank|None",
            ]
        },
    ]
    blocks = {
        "odd": json.dumps(
            {
                "package_apply_logic": None,
                "options": [{"apply_logic": condition} for condition in conditions[1:]],
            }
        ),
        "always": json.dumps(
            {
                "package_apply_logic": [],
                "options": [{"option": "A|b", "apply_logic": conditions[0]}],
            }
        ),
        "cut off": '{"options": [{"apply_logic": "Tenure|Owner"}',
    }
    measure_codes = {
        "odd": "2024_1_5_01",
        "always": "2024_1_99",
        "cut off": "2024_1_7_02",
    }
    for block_no, (name, block_json) in enumerate(blocks.items(), start=100):
        block = {"measure_info_file": "rules/odd.yml", "upgrade_name": name}
        rows["upgrade_rules"].append(
            block | {"block_no": block_no, "block_json": block_json}
        )
        measure = {
            "measure_id": block_no,
            "measure_name": name,
            "measure_code": measure_codes[name],
            "release_code": "2024_1",
        }
        rows["measure_list"].append(block | measure)
    unknown_release_fields = {
        "measure_id": 200,
        "release_code": "2030_1",
        "measure_code": "2030_1_1",
    }
    rows["measure_list"].append(rows["measure_list"][-3] | unknown_release_fields)


def _requests(rows: dict[str, list[dict]]) -> None:
    prefix = '{"geoid": "8000107", "year_range": "2040-2059"'
    suffixes = [
        "}",
        "} x",
        "}{}",
        "},{}",
        "}]",
        ', "num_samples": 3, "num_samples": 4}',
        ', "num_samples": "3"}',
        ', "num_samples": 3.0}',
        ', "num_samples": 1e1}',
        ', "num_samples": null}',
        ', "num_samples": true}',
        ', "num_samples": 0}',
        ', "num_samples": 03}',
        ', "num_samples": 2147483648}',
        ', "num_samples" :\n 1203 , "in.lighting": "Diode" }\n',
        ', "num_samples": 30, "in.orientation": "North", "in.hvac_heating_type": "Non-Ducted Heat Pump"}',
        ', "geoid": 8000107}',
        ', "geoid": null}',
        ', "in.vintage": 5, "in.vintage": "2005+", "num_samples": 2}',
        ', "in.vintage": {"a": 1, "a": 2}}',
        ', "in.vintage": null}',
        ', "in.\\u0076intage": "\\"\\u00e9\\\\", "num_samples": 2}',
        ', "in.county": "G0000000", "in.state": "BR", "num_samples": 5}',
        ', "end": "end"}',
        ', "": ""}',
    ]
    bodies = [
        *(prefix + suffix for suffix in suffixes),
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{'geoid': '8000107'}",
    ]
    duplicate_costs = [
        {"measure_code": "2024_1_5_01", "dollars": dollars}
        for dollars in (5.0, 0.0, None)
    ]
    costs = [None, {"measure_code": None, "dollars": 1.0}, *duplicate_costs]
    sent_at = datetime(2025, 5, 3, 23, 59, 59, 999_999, tzinfo=UTC)
    for request_id, body in enumerate(bodies, start=10_000):
        request = {
            "request_id": request_id,
            "sent_at": sent_at,
            "request_json": body,
            "measure_costs": costs,
        }
        rows["estimate_requests"] += [request, request]


def _add_settings_edge_cases(rows: dict[str, list[dict]]) -> None:
    for plan_row in rows["column_plan"]:
        if plan_row["field_name"] == "in.usage_level":
            plan_row |= {
                "label_encoder_dict": "Low|1|Medium|two|Low|-7||9|High",
                "listed_enumerations": "",
            }
        if plan_row["field_name"] == "in.occupants":
            plan_row |= {"label_encoder_dict": None, "listed_enumerations": "1|1|9|9|"}
    rows["fuel_prices"] += [
        {
            "fuel": "natural_gas",
            "sourcekey": "ab",
            "series_title": "Short Price of gas",
            "price": 9.0,
        },
        {"fuel": "natural_gas", "sourcekey": "011", "series_title": "", "price": 11.0},
        {"fuel": "electricity", "state_name": "", "price": 0.5},
        {"fuel": "electricity", "state_name": "Nowhere", "price": 0.25},
        {
            "fuel": "propane",
            "sourcekey": "12345",
            "series_title": 'a "title",\nin two lines',
            "price": 2.0,
        },
        {"fuel": "wood", "sourcekey": "K_WOOD_SXX_GAL", "price": 1.0},
    ]
    tract = {"state_code": "ZZ", "state_name": "Zed ", "county_gisjoin": "G0100010"}
    rows["tract_lookup"] += [
        tract | {"tract_gisjoin": "G01000100002", "county_name": "ZZ, Later"},
        tract | {"tract_gisjoin": "G01000100001", "county_name": "No separator"},
    ]
