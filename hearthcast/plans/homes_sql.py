"""DuckDB SQL queries that prepare, label and split homes. The column plan's columns are hard-coded."""

from hearthcast.plans.weather_sql import ALL_HOMES, HOTTEST_COUNTIES

BASELINE_HOMES = (
    f"SELECT * FROM ({ALL_HOMES}) WHERE measure_code = release_code || '_0'"
)
NEW_BASELINE = "SELECT * FROM homes_2024 WHERE measure_code = '2024_1_0'"


def unpivot_inputs_sql(homes_query: str) -> str:
    """Build a query that unpivots each home's inputs into ``column_name`` and ``value_text``, including nulls."""
    return f"""
    SELECT * FROM (SELECT COLUMNS(lambda name: NOT name ^@ 'in_'), COLUMNS('^in_')::VARCHAR FROM ({homes_query}))
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS('^in_')))
    """


LAKE_CONTENTS = f"""
SELECT release_code, in_state, measure_code, count(*) AS n_homes, count(DISTINCT in_county) AS n_counties,
       sum(out_electricity_kwh) AS electricity_kwh, sum(out_site_energy_kwh) AS site_energy_kwh
FROM ({ALL_HOMES}) GROUP BY ALL
"""

COUNTY_PREVIEW = f"""
SELECT bldg_id, in_state, in_county, (rank() OVER (PARTITION BY in_state, in_county ORDER BY bldg_id))::INT AS row_no,
       in_geometry_building_type, in_heating_fuel, out_site_energy_kwh
FROM ({NEW_BASELINE}) WHERE in_county IS NOT NULL QUALIFY row_no <= 10
"""

FIRST_ROWS = f"""
SELECT release_code, bldg_id, measure_code, in_county, out_site_energy_kwh FROM ({ALL_HOMES})
QUALIFY row_number() OVER (PARTITION BY release_code ORDER BY bldg_id, measure_code) <= 500
"""

HARMONISED_HOMES = """
SELECT bldg_id, measure_code, in_bedrooms, in_climate_zone,
       string_split(in_clothes_dryer, ', ')[1] AS in_clothes_dryer, usual AS in_clothes_dryer_usage_level,
       string_split(in_clothes_washer, ', ')[1] AS in_clothes_washer, usual AS in_clothes_washer_usage_level,
       string_split(in_cooking_range, ', ')[1] AS in_cooking_range, usual AS in_cooking_range_usage_level,
       in_county, in_county_and_puma, in_ducts AS in_duct_leakage_and_insulation, in_geometry_attic_type,
       in_geometry_building_number_units_mf, in_geometry_building_number_units_sfa, in_geometry_building_type,
       in_geometry_floor_area, in_geometry_stories, in_heating_fuel, in_hvac_cooling_type, in_hvac_heating_efficiency,
       in_hvac_heating_type, in_income, in_infiltration, in_insulation_ceiling, in_insulation_wall, in_lighting,
       in_occupants, in_orientation, in_overhangs, in_pv_orientation,
       string_split(in_refrigerator, ', ')[1] AS in_refrigerator, cooled AS in_refrigerator_usage_level,
       in_state, in_tenure, in_usage_level, in_vintage, in_water_heater_fuel, in_windows,
       out_electricity_kwh, out_site_energy_kwh, out_electricity_kwh_savings, out_site_energy_kwh_savings
FROM homes_2022 LEFT JOIN (
    VALUES ('Low', '80% Usage', '95% Usage'),
           ('Medium', '100% Usage', '100% Usage'),
           ('High', '120% Usage', '105% Usage')
) levels(in_usage_level, usual, cooled) USING (in_usage_level)
"""


def _parse_int_sql(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, '^[0-9]{{1,9}}$') AS INT)"


def _parse_unit_count_sql(column: str) -> str:
    return f"CASE WHEN {column} = 'None' THEN 0 ELSE {_parse_int_sql(column)} END AS {column}"


def prepare_homes_sql(homes_query: str) -> str:
    return f"""
    SELECT bldg_id, measure_code, {_parse_int_sql("in_bedrooms")} AS in_bedrooms, in_climate_zone,
           in_clothes_dryer, in_clothes_dryer_usage_level, in_clothes_washer, in_clothes_washer_usage_level,
           in_cooking_range, in_cooking_range_usage_level, in_county,
           coalesce(string_split(in_duct_leakage_and_insulation, ', ')[2], 'None') AS in_duct_insulation,
           string_split(in_duct_leakage_and_insulation, ', ')[1] AS in_duct_leakage,
           in_duct_location, in_geometry_attic_type,
           {_parse_unit_count_sql("in_geometry_building_number_units_mf")}, {_parse_unit_count_sql("in_geometry_building_number_units_sfa")},
           in_geometry_building_type, in_geometry_floor_area, {_parse_int_sql("in_geometry_stories")} AS in_geometry_stories,
           in_heating_fuel, in_household_has_tribal_persons, in_hvac_cooling_type,
           string_split(in_hvac_heating_efficiency, ',')[1] AS in_hvac_heating_efficiency,
           in_hvac_heating_type, in_infiltration, in_insulation_ceiling, in_lighting, in_occupants,
           in_orientation AS in_orientation_eastness, in_orientation AS in_orientation_northness, in_overhangs,
           in_pv_orientation AS in_pv_orientation_eastness, in_pv_orientation AS in_pv_orientation_northness,
           in_refrigerator, in_refrigerator_usage_level, in_state, in_usage_level, in_vintage,
           string_split(in_insulation_wall, ', ')[-1] AS in_wall_insulation_rating,
           string_split(in_insulation_wall, ',')[1] AS in_wall_type, in_water_heater_fuel, in_windows
    FROM ({homes_query})
    """


PREPARED_HOMES = prepare_homes_sql("FROM homes_2024")
PREPARED_BASELINE = prepare_homes_sql(NEW_BASELINE)

LABELLED_HOMES = f"""
SELECT * FROM (
    SELECT *, unnest(['electricity', 'other_fuel']) AS fuel, unnest([electric, site - electric]) AS target_kwh
    FROM (
        SELECT *, if(is_baseline, out_electricity_kwh, out_electricity_kwh_savings) AS electric,
               if(is_baseline, out_site_energy_kwh, out_site_energy_kwh_savings) AS site
        FROM ({ALL_HOMES}) JOIN (
            SELECT release_code, measure_code, bool_or(measure_name = 'Baseline') AS is_baseline
            FROM measure_list GROUP BY ALL
        ) USING (release_code, measure_code)
    )
) WHERE target_kwh IS NOT NULL
"""

TRAINING_TARGETS = f"""
SELECT measure_code, bldg_id, fuel, target_kwh, greatest(target_kwh, 0) AS clipped_kwh FROM ({LABELLED_HOMES})
"""

HOT_COLD_SPLIT = f"""
SELECT bldg_id, in_county,
       CASE WHEN in_county IN (SELECT gisjoin FROM ({HOTTEST_COUNTIES})) THEN 'hot'
            WHEN bldg_id % 4 = 0 THEN 'test' ELSE 'train' END AS subset,
       greatest(out_site_energy_kwh, 0) AS label_kwh
FROM ({NEW_BASELINE}) WHERE out_site_energy_kwh IS NOT NULL
"""
