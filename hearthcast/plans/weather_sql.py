"""County climate queries in DuckDB SQL."""

from hearthcast.plans.lookups_sql import SERVED_COUNTIES

PERIODS = (
    "['1980-1999', '2000-2019', '2020-2039', '2040-2059', '2060-2079', '2080-2099']"
)
DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
FEATURES = """avg_temp, max_temp, min_temp, hdd, cdd, avg_rh, avg_dp, max_dp, min_dp, avg_wind, max_wind,
    avg_ghr, max_ghr, avg_dnr, max_dnr, avg_dhr, max_dhr"""

_STATISTICS = """count(*) AS hours, avg(temp) AS avg_temp, max(temp) AS max_temp, min(temp) AS min_temp,
    sum(CASE WHEN temp > 18.3 THEN 0 ELSE 18.3 - temp END / 24) AS hdd,
    sum(CASE WHEN temp < 18.3 THEN 0 ELSE temp - 18.3 END / 24) AS cdd,
    avg(rh) AS avg_rh, avg(dp) AS avg_dp, max(dp) AS max_dp, min(dp) AS min_dp,
    avg(wind) AS avg_wind, max(wind) AS max_wind, avg(ghr) AS avg_ghr, max(ghr) AS max_ghr,
    avg(dnr) AS avg_dnr, max(dnr) AS max_dnr, avg(dhr) AS avg_dhr, max(dhr) AS max_dhr"""

CURRENT_CLIMATE = f"""
SELECT gisjoin, state_code, county, {_STATISTICS}
FROM (
    SELECT gisjoin, dry_bulb_c AS temp, humidity_pct AS rh, wind_speed_ms AS wind,
           ghr_wm2 AS ghr, dnr_wm2 AS dnr, dhr_wm2 AS dhr,
           CASE WHEN rh > 0 THEN ln(rh / 100) + 17.67 * temp / nullif(temp + 243.5, 0) END AS x,
           243.5 * x / nullif(17.67 - x, 0) AS dp
    FROM (SELECT DISTINCT * FROM weather_hours)
) JOIN ({SERVED_COUNTIES}) USING (gisjoin)
GROUP BY ALL
"""

_EPW_NAME_FILTER = r"regexp_matches(file_path, '[0-9]{7}_[0-9]{4}_[0-9]{4}\.epw$')"
_EPW_KEY_COLUMNS = "file_path[-21:-15] AS county_code, replace(file_path[-13:-5], '_', '-') AS year_range"

EPW_HOURS = f"""
WITH checked AS (
    SELECT file_path, line_no, {_EPW_KEY_COLUMNS}, string_split(line_text, ',') AS cells,
           list_select(cells, [7, 8, 9, 14, 15, 16, 22]) AS texts,
           CASE WHEN len(cells) < 22 THEN 'short'
                WHEN list_bool_and([regexp_full_match(text, {DECIMAL_PATTERN}) FOR text IN texts]) THEN 'ok'
                ELSE 'bad_number' END AS status
    FROM epw_lines WHERE line_no > 8 AND {_EPW_NAME_FILTER}
)
SELECT file_path, line_no, county_code, year_range, status,
       r[1] AS temp, r[2] AS dp, r[3] AS rh, r[4] AS ghr, r[5] AS dnr, r[6] AS dhr, r[7] AS wind
FROM (SELECT *, CASE WHEN status = 'ok' THEN TRY_CAST(texts AS DOUBLE[]) END AS r FROM checked)
"""

_EPW_FILES = f"""
SELECT file_path, max(delivered_at) AS delivered_at, {_EPW_KEY_COLUMNS} FROM epw_lines WHERE {_EPW_NAME_FILTER} GROUP BY file_path
"""


def latest_file_climate_sql(files_filter: str = "true") -> str:
    """Return SQL for the climate of the latest file per county and period, among files matching ``files_filter``."""
    return f"""
    SELECT gisjoin, newest.year_range, file_path, state_code, county, {_STATISTICS}
    FROM (
        SELECT * FROM ({_EPW_FILES}) JOIN ({SERVED_COUNTIES}) ON county_code = gisjoin[2:3] || gisjoin[5:8] || '1'
        WHERE {files_filter}
        QUALIFY row_number() OVER (PARTITION BY gisjoin, year_range ORDER BY delivered_at DESC, file_path DESC) = 1
    ) newest JOIN ({EPW_HOURS}) USING (file_path)
    WHERE status = 'ok' GROUP BY ALL
    """


FUTURE_CLIMATE_BY_FILE = latest_file_climate_sql()
FUTURE_CLIMATE = f"SELECT * EXCLUDE (file_path) FROM ({FUTURE_CLIMATE_BY_FILE})"

COVERAGE = f"""
SELECT gisjoin, n_homes, gisjoin IN (SELECT county_gisjoin FROM tract_lookup) AS listed,
       gisjoin IN (SELECT gisjoin FROM ({CURRENT_CLIMATE})) AS has_current,
       nullif(array_to_string([p FOR p IN {PERIODS} IF NOT list_contains(coalesce(periods, []), p)], '|'), '')
           AS missing_periods
FROM (
    SELECT in_county AS gisjoin, count(*) AS n_homes FROM homes_2024
    WHERE measure_code = '2024_1_0' AND in_county IS NOT NULL GROUP BY 1
) LEFT JOIN (SELECT gisjoin, list(year_range) AS periods FROM ({FUTURE_CLIMATE}) GROUP BY 1) USING (gisjoin)
"""

HOTTEST_COUNTIES = f"""
SELECT gisjoin, (row_number() OVER (ORDER BY round(avg_temp, 6) DESC, gisjoin))::INT AS rank_no, state_code, avg_temp
FROM ({CURRENT_CLIMATE}) WHERE avg_temp IS NOT NULL
QUALIFY rank_no <= least(500, ceil(count(*) OVER () / 6))
"""

ALL_HOMES = """
SELECT '2022_1' AS release_code, * FROM homes_2022 UNION ALL BY NAME SELECT '2024_1' AS release_code, * FROM homes_2024
"""

HOMES_WITH_CURRENT_CLIMATE = f"""
SELECT release_code, bldg_id, measure_code, {FEATURES}
FROM ({ALL_HOMES}) LEFT JOIN ({CURRENT_CLIMATE}) ON in_county = gisjoin
"""

HOMES_WITH_FUTURE_CLIMATE = f"""
SELECT bldg_id, year_range, {FEATURES}
FROM (
    SELECT bldg_id, in_county AS gisjoin, unnest({PERIODS}) AS year_range
    FROM homes_2024 WHERE measure_code = '2024_1_0'
)
LEFT JOIN ({FUTURE_CLIMATE}) USING (gisjoin, year_range)
"""
