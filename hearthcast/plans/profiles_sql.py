"""DuckDB SQL queries for data profiling and data quality checks on the homes tables."""

from hearthcast.plans.homes_sql import (
    HARMONISED_HOMES,
    NEW_BASELINE,
    PREPARED_BASELINE,
    PREPARED_HOMES,
    unpivot_inputs_sql,
    prepare_homes_sql,
)
from hearthcast.plans.rules_sql import MODEL_FIELDS
from hearthcast.plans.weather_sql import CURRENT_CLIMATE, FEATURES, HOTTEST_COUNTIES

_COLUMN_TYPES = f"""
SELECT column_name, if(column_type = 'INTEGER', 'int', 'category') AS column_type
FROM (DESCRIBE {PREPARED_BASELINE}) WHERE column_name ^@ 'in_'
"""

DATA_DICTIONARY = f"""
SELECT column_name, column_type, coalesce(string_agg(DISTINCT value_text, '|' ORDER BY value_text), '') AS enumerations,
       count(DISTINCT value_text) AS num_enumerations, count(value_text) < count(bldg_id) AS has_null
FROM ({_COLUMN_TYPES}) LEFT JOIN ({unpivot_inputs_sql(PREPARED_BASELINE)}) USING (column_name) GROUP BY ALL
"""

TYPICAL_HOME = f"""
SELECT column_name, column_type,
       first(value_text ORDER BY n DESC, value_text) FILTER (column_type = 'category') AS mode_value,
       avg(TRY_CAST(value_text AS INT)) FILTER (column_type = 'int') AS mean_value
FROM ({_COLUMN_TYPES}) LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY column_name, value_text) AS n
    FROM ({unpivot_inputs_sql(PREPARED_BASELINE)}) WHERE value_text IS NOT NULL
) USING (column_name)
GROUP BY ALL
"""

CATEGORY_CODES = f"""
SELECT column_name, value_text, (row_number() OVER (PARTITION BY column_name ORDER BY value_text) - 1)::INT AS code,
       count(*) AS n_homes
FROM ({unpivot_inputs_sql(NEW_BASELINE)}) WHERE value_text IS NOT NULL GROUP BY column_name, value_text
"""


def _input_fields_sql(table: str) -> str:
    return f"SELECT 'in.' || column_name[4:] AS field FROM (DESCRIBE {table}) WHERE column_name ^@ 'in_'"


REFRESHED_PLAN = f"""
SELECT field_name, keep_for_model,
       if(seen IS NULL, 'Not observed', coalesce(array_to_string(seen, '|'), '')) AS actual_enumerations,
       len(seen) AS num_enumerations, len([v FOR v IN seen IF NOT list_contains(listed, v)]) AS n_added,
       CASE WHEN seen IS NOT NULL THEN len([v FOR v IN listed IF NOT list_contains(seen, v)]) END AS n_removed
FROM (
    SELECT *, list_distinct(coalesce(string_split(listed_enumerations, '|'), [])) AS listed,
           CASE WHEN field_name IN ({_input_fields_sql("homes_2024")}) THEN coalesce(held, []) END AS seen
    FROM column_plan LEFT JOIN (
        SELECT 'in.' || column_name[4:] AS field_name, list(value_text ORDER BY value_text) AS held
        FROM ({CATEGORY_CODES}) GROUP BY 1
    ) USING (field_name)
)
"""

COLUMN_STATISTICS = f"""
SELECT measure_code, column_name, sum(n)::BIGINT AS n_values, nullif(count(value_text), 0) AS n_distinct,
       first(value_text ORDER BY n DESC, value_text) AS top_value, nullif(max(n), 0) AS top_count
FROM (
    SELECT measure_code, column_name, value_text, count(value_text) AS n
    FROM ({unpivot_inputs_sql("FROM homes_2024")}) GROUP BY ALL
)
GROUP BY ALL
UNION ALL BY NAME
SELECT measure_code, column_name, count(x) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM homes_2024 UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS('^out_'))) GROUP BY ALL
"""

NULL_COUNTS = f"""
SELECT climate_group, column_name, count(*) - count(x) AS n_null, count(*) AS n_homes
FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT if(in_county IN (SELECT gisjoin FROM ({HOTTEST_COUNTIES})), 'hot', 'cold') AS climate_group,
               COLUMNS('^in_'), {FEATURES}
        FROM ({PREPARED_BASELINE}) LEFT JOIN ({CURRENT_CLIMATE}) ON in_county = gisjoin
    )
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE climate_group)))
GROUP BY ALL HAVING n_null > 0
"""

RELEASE_COLUMNS = f"""
SELECT field, field IN ({MODEL_FIELDS}) AS kept,
       CASE sum(mark) WHEN 3 THEN 'both' WHEN 1 THEN 'only_2022' WHEN 2 THEN 'only_2024' ELSE 'neither' END AS presence
FROM (
    SELECT field, 1 AS mark FROM ({_input_fields_sql("homes_2022")})
    UNION ALL SELECT field, 2 FROM ({_input_fields_sql("homes_2024")})
    UNION ALL SELECT field_name, 0 FROM ({MODEL_FIELDS})
) GROUP BY field
"""

_OLD_PREPARED = prepare_homes_sql(
    f"SELECT *, NULL AS in_duct_location, NULL AS in_household_has_tribal_persons FROM ({HARMONISED_HOMES})"
)

RELEASE_PARITY = f"""
SELECT column_name,
       CASE WHEN column_name IN ('in_duct_location', 'in_household_has_tribal_persons') THEN 'MISSING'
            WHEN count(value_text) FILTER (mark < 3) = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict,
       count(value_text) FILTER (mark = 3) AS n_shared,
       string_agg(value_text, '|' ORDER BY value_text) FILTER (mark = 1) AS only_2022,
       string_agg(value_text, '|' ORDER BY value_text) FILTER (mark = 2) AS only_2024
FROM ({_COLUMN_TYPES}) LEFT JOIN (
    SELECT column_name, value_text, bit_or(mark) AS mark
    FROM (
        SELECT column_name, value_text, 1 AS mark FROM ({unpivot_inputs_sql(_OLD_PREPARED)})
        UNION ALL SELECT column_name, value_text, 2 FROM ({unpivot_inputs_sql(PREPARED_HOMES)})
    ) GROUP BY ALL
) USING (column_name) GROUP BY column_name
"""
