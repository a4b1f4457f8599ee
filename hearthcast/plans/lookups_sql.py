"""DuckDB SQL queries for the lookup tables."""

COUNTIES = """
SELECT gisjoin, state_code, county, (row_number() OVER (PARTITION BY state_code ORDER BY gisjoin))::INT AS county_no
FROM (
    SELECT county_gisjoin AS gisjoin, state_code, string_split(county_name, ', ')[2] AS county
    FROM tract_lookup
    QUALIFY row_number() OVER (PARTITION BY county_gisjoin ORDER BY tract_gisjoin) = 1
)
"""

SERVED_COUNTIES = f"SELECT gisjoin, state_code, county FROM ({COUNTIES}) WHERE state_code NOT IN ('AK', 'HI', 'PR')"

GEOIDS = """
WITH cells AS (
    SELECT unnest(cells) AS cell, generate_subscripts(cells, 1) AS cell_no
    FROM (
        SELECT string_split(line_text, chr(9)) AS cells FROM trait_lines
        WHERE release_code = '2024_1' AND file_name = 'County and PUMA.tsv' AND line_no = 1
    )
), places AS (
    SELECT cell_no, cell[8:] AS place, string_split(cell[8:], ', ') AS pieces FROM cells WHERE cell ^@ 'Option='
)
SELECT pieces[2][2:3] || pieces[2][5:] AS geoid, arg_max(place, cell_no) AS county_and_puma,
       arg_max(pieces[1], cell_no) AS gisjoin, count(*)::INT AS n_cells
FROM places WHERE len(pieces) = 2 GROUP BY 1
"""

STATE_AREAS = """
SELECT state_name, (row_number() OVER (ORDER BY state_name))::INT AS state_no,
       count(DISTINCT puma_gisjoin) AS n_areas, count(DISTINCT area) AS n_names,
       coalesce(string_agg(DISTINCT area, '|' ORDER BY area), '') AS area_names
FROM (SELECT *, replace(puma_name, ' PUMA', '') AS area FROM tract_lookup WHERE state_code NOT IN ('AK', 'HI', 'PR'))
GROUP BY state_name
"""

UTILITY_RATES = """
WITH prices AS (
    SELECT *, CASE WHEN fuel = 'natural_gas' AND length(sourcekey) >= 3 THEN sourcekey[-3:-2]
                   WHEN fuel IN ('fuel_oil', 'propane') AND length(sourcekey) >= 6 THEN sourcekey[-6:-5] END AS code
    FROM (SELECT DISTINCT * FROM fuel_prices)
), coded AS (
    SELECT fuel, price, CASE WHEN fuel <> 'electricity' THEN code ELSE (
        SELECT min(gas.code) FROM prices gas
        WHERE gas.fuel = 'natural_gas' AND string_split(gas.series_title, ' Price ')[1] = own.state_name
    ) END AS state_code
    FROM prices own
), filled AS (
    SELECT state_code, fuel,
           (SELECT avg(price) FROM coded c WHERE c.fuel = grid.fuel AND c.state_code = grid.state_code) AS own,
           (SELECT avg(price) FROM coded c WHERE c.fuel = grid.fuel) AS overall
    FROM (
        SELECT DISTINCT state_code, unnest(['electricity', 'natural_gas', 'fuel_oil', 'propane']) AS fuel
        FROM coded WHERE state_code IS NOT NULL
    ) grid
)
SELECT state_code,
       max(coalesce(own, overall)) FILTER (fuel = 'electricity') AS electricity_per_kwh,
       max(coalesce(own, overall)) FILTER (fuel = 'natural_gas') / 10.37 AS gas_per_therm,
       max(coalesce(own, overall)) FILTER (fuel = 'fuel_oil') / 1.4 AS oil_per_therm,
       max(coalesce(own, overall)) FILTER (fuel = 'propane') / 0.915 AS propane_per_therm,
       (4 - count(own))::INT AS n_filled
FROM filled GROUP BY state_code
"""
