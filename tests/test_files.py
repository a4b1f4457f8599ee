"""Test raw file ingestion jobs and table appends, upserts and overwrites."""

import csv
import json
import os
from collections import defaultdict
from pathlib import Path
from urllib.parse import quote

import pytest
from pyspark.sql.functions import col, lit

from hearthcast.domain import field_of
from hearthcast.frames import from_records, input_columns, union_releases
from hearthcast.plans import (
    homes,
    lookups,
    lookups_sql,
    profiles,
    rules,
    traits,
    traits_sql,
    weather,
    weather_sql,
)
from hearthcast.plans.inputs import Inputs
from hearthcast.sources import lake, stores
from hearthcast.sources.built import (
    BUILT_DIR_SETTING,
    BuiltTables,
    IncompleteTable,
    building,
)
from hearthcast.sources.results import RESULT_COLUMNS
from hearthcast.sources.storage import materialize, short_lived_scratch, get_work_folder
from hearthcast.sources.text_files import read_csv, write_csv
from tests.helpers import (
    assert_same_rows,
    copy_tables_with_changes,
    list_parquet_files,
    records,
)
from tests.odd_tables import EDGE_CASE_STRINGS


def write_file(path: Path, text: str) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def write_records(path: Path, columns: list[str], rows: list[dict]) -> None:
    with write_file(path, "").open("w", newline="") as file:
        writer = csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerows([columns, *([row[name] for name in columns] for row in rows)])


def read_single_json_document(folder: Path):
    (part_file,) = folder.glob("part-*")
    return json.loads(part_file.read_text())


def write_epw(folder: Path, name: str, delivered_at: int, temperatures: list) -> None:
    hourly_lines = [
        f"2011,1,1,1,0,A,{temp},1,50,0,0,0,0,10,20,30,0,0,0,0,0,4,0,0"
        for temp in temperatures
    ]
    os.utime(
        write_file(folder / name, "\n".join(["HEADER"] * 8 + hourly_lines)),
        (delivered_at, delivered_at),
    )


@pytest.fixture
def use_built(spark):
    yield lambda folder: spark.conf.set(BUILT_DIR_SETTING, folder)
    spark.conf.unset(BUILT_DIR_SETTING)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [{"n": n, "text": text} for n, text in enumerate([*EDGE_CASE_STRINGS, None])]
    df = from_records(spark, rows, "n int, text string")
    write_csv(df, str(tmp_path / "texts"))
    assert_same_rows(read_csv(spark, str(tmp_path / "texts"), df.schema), df)


def test_scratch_tables_use_work_folder_and_short_lived_tables_are_deleted(spark):
    retained_df = materialize(spark.range(3), "kept")
    with short_lived_scratch(spark):
        temp_files = materialize(spark.range(3), "brief").inputFiles()
    assert get_work_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir", ""))
    assert all(
        get_work_folder(spark) in path
        for path in [*retained_df.inputFiles(), *temp_files]
    )
    assert retained_df.count() == 3
    assert not any(Path(path.removeprefix("file://")).exists() for path in temp_files)


def test_builds_catalog_and_ingests_trait_files(spark, odd_db, tmp_path):
    files = defaultdict(dict)
    for line in odd_db.records("FROM trait_lines ORDER BY line_no"):
        files[line["release_code"], line["file_name"]][line["line_no"]] = line[
            "line_text"
        ]
    for (release, name), lines in files.items():
        if 1 in lines:
            write_file(
                tmp_path / "raw files" / release / quote(name, " "),
                "\n".join(lines.values()) + "\n",
            )
    source_dir = str(tmp_path / "raw files")
    output_dir = tmp_path / "out"

    assert_same_rows(
        traits.build_trait_catalog(spark, source_dir, str(output_dir)),
        odd_db.table(traits_sql.CATALOG),
    )
    assert len(list(output_dir.glob("trait_catalog/release_code=*/*.csv"))) == 2
    assert (
        read_single_json_document(output_dir / "trait_fields.json")["Misc::Rain Tank"]
        == "in.misc/rain_tank"
    )
    for _ in range(2):
        assert_same_rows(
            traits.ingest_trait_tables(spark, source_dir, str(output_dir)),
            odd_db.table(traits_sql.DATA_LINES),
        )


def test_builds_utility_rates_and_reports_unmatched_prices(spark, odd_db, tmp_path):
    for fuel in ("electricity", "natural_gas", "fuel_oil", "propane"):
        columns = (
            ["state_name", "price"]
            if fuel == "electricity"
            else ["sourcekey", "series_title", "price"]
        )
        write_records(
            tmp_path / f"{fuel}.csv",
            columns,
            odd_db.records(f"FROM fuel_prices WHERE fuel = '{fuel}'"),
        )
    rates_df = lookups.build_utility_rates(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(rates_df, odd_db.table(lookups_sql.UTILITY_RATES))
    unmatched_df = spark.read.csv(
        str(tmp_path / "out/prices_without_state.csv"),
        header=True,
        multiLine=True,
        escape='"',
    )
    unmatched_keys = {row.sourcekey or row.state_name for row in unmatched_df.collect()}
    assert {"ab", "12345", "Nowhere"} <= unmatched_keys and unmatched_keys.isdisjoint(
        {"011", "Whole Union"}
    )


def test_ingests_rules_and_quarantines_invalid_files(spark, tmp_path):
    pytest.importorskip("yaml")
    text = """
        shared: &gas {or: [Heating Fuel|Natural Gas]}
        upgrades:
          - upgrade_name: Empty
          - upgrade_name: Furnace
            options: [{option: Furnace|New, apply_logic: *gas, lifetime: 20}, {apply_logic: [], costs: [{value: 1}]}]
            package_apply_logic: Été|1
    """
    write_file(tmp_path / "in/2024/plant.yml", text)
    write_file(tmp_path / "in/notes.txt", "upgrades: [{upgrade_name: Ignored}]")
    # Synthetic invalid files, including an unsafe Python tag and exponential alias expansion (billion laughs).
    nested_aliases = "".join(f"k{n + 1}: &k{n + 1} [*k{n}, *k{n}]\n" for n in range(40))
    invalid_docs = [
        "",
        "prose",
        "upgrades: [",
        "upgrades: [*gas]",
        "upgrades: {}",
        "upgrades: &own [*own]",
    ]
    invalid_docs += [
        "upgrades: [!!python/name:os.getcwd ]",
        f"k0: &k0 {'x' * 999}\n{nested_aliases}upgrades: *k40",
    ]
    for i, text in enumerate(invalid_docs):
        write_file(tmp_path / f"in/drafts/{i}.yaml", text)

    assert sorted(
        map(
            tuple,
            rules.ingest_rule_files(
                spark, str(tmp_path / "in"), str(tmp_path)
            ).collect(),
        )
    ) == [
        ("2024/plant.yml", 1, 0, "Empty", None, None, None, None, 0),
        (
            "2024/plant.yml",
            2,
            1,
            "Furnace",
            '"Été|1"',
            "Furnace|New",
            '{"or":["Heating Fuel|Natural Gas"]}',
            20.0,
            0,
        ),
        ("2024/plant.yml", 2, 2, "Furnace", '"Été|1"', None, "[]", None, 1),
    ]
    quarantined_rows = spark.read.parquet(
        str(tmp_path / "unusable_rule_files")
    ).collect()
    assert sorted(row.measure_info_file for row in quarantined_rows) == [
        f"drafts/{n}.yaml" for n in range(len(invalid_docs))
    ]
    blocks = sorted(Inputs(spark, str(tmp_path))["upgrade_rules"].collect())
    assert [block[:3] for block in blocks] == [
        ("2024/plant.yml", 1, "Empty"),
        ("2024/plant.yml", 2, "Furnace"),
    ]
    assert json.loads(blocks[1].block_json)["options"][0]["apply_logic"] == {
        "or": ["Heating Fuel|Natural Gas"]
    }


def test_ingests_simulation_results_into_homes_table(spark, small_dir, tmp_path):
    expected_df = Inputs(spark, small_dir).homes()
    raw_names = {name: field_of(name) for name in input_columns(expected_df)} | {
        v: k for k, v in RESULT_COLUMNS.items()
    }
    raw_df = expected_df.withColumnsRenamed(raw_names).withColumn("out.unused", lit(1))
    savings_columns = [name for name in raw_df.columns if name.endswith(".savings")]
    shifted_ids_df = raw_df.withColumn("bldg_id", col("bldg_id") + 1)
    deliveries = [
        {"2024_1_0": raw_df.drop(*savings_columns), "2024_1_5_01": shifted_ids_df},
        {"2024_1_5_01": raw_df},
    ]
    for i, delivery in enumerate(deliveries):
        for code, df in delivery.items():
            df.filter(col("measure_code") == code).write.parquet(
                f"{tmp_path}/{i}/results/2024_1/{code}"
            )
        homes.ingest_simulation_results(spark, f"{tmp_path}/{i}", str(tmp_path))
    stored_df = Inputs(spark, str(tmp_path)).homes()
    assert sorted(stored_df.dtypes) == sorted(expected_df.dtypes)
    assert_same_rows(
        stored_df.select(*expected_df.columns),
        expected_df.filter(col("measure_code").isin(*deliveries[0])),
    )


def test_parses_results_with_per_file_headers_and_quarantines_invalid_lines(
    spark, tmp_path
):
    label = "out.electricity.total.energy_consumption.kwh"
    folder = tmp_path / "in/results/2022_1/07"
    rejected = {
        '4,TV,"open,1': "unclosed_quote",
        "5,TV,x": "cell_count",
        "": "cell_count",
        "-6,TV,x,1": "bad_id",
    }
    rejected |= {
        '7,"",x,1': "no_state",
        "8,TV,x,NaN": "bad_label",
        "1,TV,x,1e999": "bad_label",
    }
    accepted = [
        "1,TV,old,1",
        '1,TV,"say ""a, b"" \\",-2.5e1',
        "2,TV,first file,3",
        '"003",NA, None,',
    ]
    write_file(
        folder / "a.csv",
        "\r\n".join([f"bldg_id,in.state,in.ducts,{label}", *accepted, *rejected]),
    )
    write_file(folder / "b.csv", '"in.state",unused,bldg_id\nBR,x,2\n')
    for ignored_file in ("c.csv.tmp", "deeper/d.csv"):
        write_file(folder / ignored_file, "bldg_id,in.state\n9,TV\n")
    ingested_df = homes.ingest_simulation_results(
        spark, str(tmp_path / "in"), str(tmp_path)
    )
    actual_df = ingested_df.select(
        "measure_code", "bldg_id", "in_state", "in_ducts", "out_electricity_kwh"
    )
    assert sorted(actual_df.collect()) == [
        ("07", 1, "TV", 'say "a, b" \\', -25.0),
        ("07", 2, "BR", None, None),
        ("07", 3, "NA", " None", None),
    ]
    quarantined_rows = spark.read.parquet(str(tmp_path / "rejected_results")).collect()
    assert sorted(quarantined_rows) == sorted(
        ("results/2022_1/07/a.csv", *pair) for pair in rejected.items()
    )


def test_tract_ingestion_deduplicates_rows_and_validates_columns(spark, tmp_path):
    header = "puma_name,other,tract_gisjoin,state_abbreviation,state_name,county_name,nhgis_2010_county_gisjoin"
    lines = [
        f"{header},puma_gisjoin",
        *['"",1,007,NA, None ,"O\'B, ""é""",G1,'] * 2,
        "Area,2,g1,AK,Aland,C,G2,P",
    ]
    actual_df = lookups.ingest_tract_list(
        spark, str(write_file(tmp_path / "a.csv", "\n".join(lines))), str(tmp_path)
    )
    expected = [("007", "NA", " None ", 'O\'B, "é"', "G1", None, None, 2)]
    expected += [("g1", "AK", "Aland", "C", "G2", "P", "Area", 1)]
    assert (
        sorted(actual_df.collect()) == expected
        and Inputs(spark, str(tmp_path))["tract_lookup"].count() == 2
    )
    with pytest.raises(ValueError, match="lacks the column puma_gisjoin"):
        lookups.ingest_tract_list(spark, str(write_file(tmp_path / "b.csv", header)))


def test_appends_are_compacted_and_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "PARTS_PER_BUNDLE", 3)
    table = stores.AppendTable(spark, str(tmp_path), "id bigint")
    for part_no in (0, 1, 2, 2, 3, 0, 4, 5, 6):
        table.append(part_no, spark.range(part_no, part_no + 1, numPartitions=1))
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert (table.last_part(), len(table.read().inputFiles())) == (6, 3)


def test_refreshed_column_plan_is_used_by_next_run(spark, odd_dir, tmp_path):
    data_dir = copy_tables_with_changes(odd_dir, tmp_path / "tables")
    first_run_df = profiles.column_plan_refresh(spark, odd_dir, data_dir)
    assert Inputs(spark, data_dir).path("column_plan").endswith(".csv")
    assert Inputs(spark, data_dir).plan == Inputs(spark, odd_dir).plan
    assert_same_rows(profiles.column_plan_refresh(spark, data_dir), first_run_df)


def test_current_climate_build_resumes_incrementally(spark, odd_dir, odd_db, tmp_path):
    hours_by_county = defaultdict(list)
    for hour in odd_db.records("FROM weather_hours"):
        hours_by_county[hour["state_code"], hour["gisjoin"]].append(hour)

    def write_inputs_and_run(counties: list[tuple[str, str]]):
        for state, county in counties:
            hours = hours_by_county[state, county]
            write_records(
                tmp_path / f"in/state_code={state}/gisjoin={county}/year.csv",
                list(hours[0])[2:],
                hours,
            )
        return weather.build_current_climate(
            spark, odd_dir, str(tmp_path / "in"), str(tmp_path / "out")
        )

    first_counties = {
        row.gisjoin for row in write_inputs_and_run(list(hours_by_county)[:8]).collect()
    }
    first_files = list_parquet_files(tmp_path / "out")
    # Simulate a partial file left by an interrupted append.
    write_file(
        tmp_path / "out/current_climate/part-00000002-0000/part-0.parquet", "cut off"
    )
    expected = odd_db.table(weather_sql.CURRENT_CLIMATE)
    assert_same_rows(write_inputs_and_run(list(hours_by_county)[8:]), expected)
    all_files = list_parquet_files(tmp_path / "out")
    assert_same_rows(write_inputs_and_run([]), expected)
    assert first_files < all_files == list_parquet_files(tmp_path / "out")
    stored_rows = (
        BuiltTables(spark, str(tmp_path / "out")).current_climate.read().collect()
    )
    assert {(row.gisjoin in first_counties, row.run_no) for row in stored_rows} == {
        (True, 1),
        (False, 2),
    }


def test_upsert_replaces_only_rows_with_newer_epw_files(spark, small_dir, tmp_path):
    def run(job, folder: str) -> dict[str, tuple]:
        rows = records(
            job(spark, small_dir, str(tmp_path / folder), str(tmp_path / "out"))
        )
        return {
            row["year_range"][:4]: (row["hours"], row["avg_temp"], row.get("outcome"))
            for row in rows
        }

    write_epw(
        tmp_path / "first/TV/A County", "a_B8000101_1980_1999.epw", 100, [10, "n/a", 20]
    )
    write_epw(tmp_path / "first/TV/A County", "a_B8000101_2000_2019.epw", 100, [1])
    write_epw(
        tmp_path / "first/TV/A County/again", "a_B8000101_2000_2019.epw", 200, [2]
    )
    write_epw(tmp_path / "first/TV/A County", "a_B8000101_2020_2039.epw", 100, [3])
    write_epw(tmp_path / "first/TV/Unknown", "a_B0000001_2020_2039.epw", 100, [3])
    expected_initial = {
        "1980": (2, 15.0, None),
        "2000": (1, 2.0, None),
        "2020": (1, 3.0, None),
    }
    assert (
        run(weather.build_future_climate, "first")
        == run(weather.build_future_climate, "first")
        == expected_initial
    )
    unchanged_files = {
        path
        for path in list_parquet_files(tmp_path / "out")
        if "year_range=1980" in str(path)
    }

    write_epw(tmp_path / "second", "older_B8000101_1980_1999.epw", 50, [0])
    write_epw(tmp_path / "second", "newer_B8000101_2000_2019.epw", 300, [5, 7])
    write_epw(tmp_path / "second", "empty_B8000101_2020_2039.epw", 300, [])
    write_epw(tmp_path / "second", "extra_B8000101_2040_2059.epw", 300, [9])
    expected_merged = {
        "1980": (2, 15.0, "kept"),
        "2000": (2, 6.0, "replaced"),
        "2040": (1, 9.0, "inserted"),
    }
    assert run(weather.merge_future_climate, "second") == expected_merged
    files = list_parquet_files(tmp_path / "out")
    for folder in ("first", "second"):
        assert run(weather.merge_future_climate, folder) == {
            key: (*row[:2], "kept") for key, row in expected_merged.items()
        }
    assert unchanged_files and unchanged_files < files == list_parquet_files(
        tmp_path / "out"
    )


def test_prebuilt_lookups_are_used_instead_of_raw_tables(
    spark, odd_dir, odd_db, tmp_path, use_built
):
    empty_overrides = dict.fromkeys(
        ("weather_hours", "epw_lines", "fuel_prices"), lambda _: []
    )
    data_dir = copy_tables_with_changes(odd_dir, tmp_path, **empty_overrides)
    raw = Inputs(spark, odd_dir)
    built = BuiltTables(spark, str(tmp_path / "built"))
    with building(built.current_climate), building(built.future_climate), building(
        built.utility_rates
    ):
        weather.append_missing_counties(
            raw["weather_hours"], raw.counties, built.folder
        )
        built.utility_rates.replace(raw.rates)
    weather.upsert_delivery(raw["epw_lines"], raw.counties, built.folder)
    use_built(built.folder)

    assert_same_rows(
        weather.weather_coverage(spark, data_dir), odd_db.table(weather_sql.COVERAGE)
    )
    assert_same_rows(
        weather.hottest_counties(spark, data_dir),
        odd_db.table(weather_sql.HOTTEST_COUNTIES),
    )
    assert_same_rows(
        weather.homes_future_weather(spark, data_dir),
        odd_db.table(weather_sql.HOMES_WITH_FUTURE_CLIMATE),
    )
    assert_same_rows(
        Inputs(spark, data_dir).rates, odd_db.table(lookups_sql.UTILITY_RATES)
    )


def test_incomplete_climate_tables_are_never_read(
    spark, small_dir, tmp_path, use_built
):
    data_dir = copy_tables_with_changes(small_dir, tmp_path)
    raw = Inputs(spark, small_dir)
    built = BuiltTables(spark, data_dir)
    county_filter = col("gisjoin") == "G8000010"
    # Simulate an interrupted first append and partially built tables containing a single county.
    write_file(
        tmp_path / "current_climate/part-00000001-0000/part-0.parquet", "cut off"
    )
    built.live_climate.replace(raw.current_climate.filter(county_filter))
    weather.upsert_delivery(
        raw["epw_lines"], raw.counties.filter(county_filter), data_dir
    )
    jobs = weather.homes_current_weather, weather.homes_future_weather
    expected_by_job = {job: job(spark, small_dir).toArrow() for job in jobs}
    for job, expected in expected_by_job.items():
        assert_same_rows(job(spark, data_dir), expected)

    use_built(data_dir)
    for job in expected_by_job:
        with pytest.raises(IncompleteTable, match="has not finished building"):
            job(spark, data_dir)
    with building(built.current_climate):
        weather.append_missing_counties(raw["weather_hours"], raw.counties, data_dir)
    assert_same_rows(
        weather.homes_current_weather(spark, data_dir),
        expected_by_job[weather.homes_current_weather],
    )
    next(tmp_path.glob(f"current_climate/*/{stores.COMPLETION_MARKER}")).unlink()
    with pytest.raises(IncompleteTable, match="but has 0"):
        weather.hottest_counties(spark, data_dir)


def test_invalid_epw_lines_are_quarantined_with_raw_text(
    spark, odd_dir, odd_db, tmp_path
):
    weather.weather_future_hours(spark, odd_dir, str(tmp_path))
    expected_sql = f"""
        SELECT file_path, line_no, status, line_text FROM ({weather_sql.EPW_HOURS})
        JOIN epw_lines USING (file_path, line_no) WHERE status <> 'ok'
    """
    quarantine_df = spark.read.parquet(str(tmp_path / "future_hours/table=quarantine"))
    assert_same_rows(
        quarantine_df.select("file_path", "line_no", "status", "line_text"),
        odd_db.table(expected_sql),
    )


def test_lake_preserves_all_rows_and_overwrites_single_state_partition(
    spark, odd_dir, tmp_path
):
    folder = tmp_path / "homes_by_state"
    homes_by_release = Inputs(spark, odd_dir).homes_by_release()
    homes.homes_by_state_publish(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        lake.read_lake(spark, str(folder)), union_releases(homes_by_release)
    )

    other_state_files = {
        path for path in list_parquet_files(folder) if "state=TV" not in path.parts
    }
    baseline = Inputs(spark, odd_dir).baseline_by_release()
    lake.publish_homes(baseline, str(folder), state="TV")
    assert other_state_files < list_parquet_files(folder)

    # Corrupt the other states' files to verify partition pruning: reading any of them would fail.
    for path in other_state_files:
        path.write_text("damaged")
    expected_df = union_releases(baseline).filter(col("in_state") == "TV")
    assert_same_rows(lake.read_lake(spark, str(folder), "TV"), expected_df)


def test_published_json_documents_match_job_results(spark, small_dir, tmp_path):
    states = lookups.state_area_lists(spark, small_dir, str(tmp_path)).collect()
    assert read_single_json_document(tmp_path / "states.json") == sorted(
        row.state_name for row in states
    )

    dictionary_rows = profiles.data_dictionary_build(
        spark, small_dir, str(tmp_path)
    ).collect()
    published = read_single_json_document(tmp_path / "data_dictionary.json")
    enumerations = {
        name: "|".join(entry["values"]) for name, entry in published.items()
    }
    assert enumerations == {
        row.column_name: row.enumerations for row in dictionary_rows
    }

    profiles.typical_home_profile(spark, small_dir, str(tmp_path))
    document = read_single_json_document(tmp_path / "typical_home.json")
    assert (
        document["types"]["in_bedrooms"],
        type(document["values"]["in_bedrooms"]),
    ) == ("int", float)
    assert records(profiles.load_typical_home(spark, str(tmp_path))) == [
        document["values"]
    ]
