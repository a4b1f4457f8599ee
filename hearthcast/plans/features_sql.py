"""DuckDB SQL queries for feature encoding and scaling."""

from hearthcast.plans.homes_sql import (
    HOT_COLD_SPLIT,
    NEW_BASELINE,
    PREPARED_BASELINE,
    unpivot_inputs_sql,
)
from hearthcast.plans.weather_sql import CURRENT_CLIMATE, FEATURES

_TRAINING = f"SELECT bldg_id, out_electricity_kwh AS y FROM ({NEW_BASELINE}) WHERE y IS NOT NULL AND bldg_id % 4 <> 0"
_CELLS = unpivot_inputs_sql(PREPARED_BASELINE)
_NORTHNESS = "North|4|Northeast|3|East|2|Southeast|1|South|0|Southwest|1|West|2|Northwest|3|None|2"
_EASTNESS = "North|2|Northeast|3|East|4|Southeast|3|South|2|Southwest|1|West|0|Northwest|1|None|2"


def _planned_columns_sql(encoder: str) -> str:
    return f"""
    SELECT 'in_' || field_name[4:] AS column_name, label_encoder_dict AS pairs FROM column_plan
    WHERE keep_for_model IN ('Yes', 'Split') AND encoder = '{encoder}'
    """


ORDINAL_CODES = f"""
WITH maps AS (
    {_planned_columns_sql("Ordinal")} UNION ALL VALUES
    ('in_duct_leakage', 'None|-10|0% Leakage|0|10% Leakage|10|20% Leakage|20|30% Leakage|30'),
    ('in_duct_insulation', 'Uninsulated|0|R-4|4|R-6|6|R-8|8'),
    ('in_wall_insulation_rating', 'Uninsulated|0|R-7|7|R-11|11|R-15|15|R-19|19'),
    ('in_orientation_northness', '{_NORTHNESS}'), ('in_pv_orientation_northness', '{_NORTHNESS}'),
    ('in_orientation_eastness', '{_EASTNESS}'), ('in_pv_orientation_eastness', '{_EASTNESS}')
), mapped AS (
    SELECT column_name, pieces[i] AS value_text, arg_max(TRY_CAST(pieces[i + 1] AS INT), i) AS number
    FROM (SELECT *, unnest(range(1, len(pieces), 2)) AS i FROM (SELECT *, string_split(pairs, '|') AS pieces FROM maps))
    WHERE regexp_full_match(pieces[i + 1], '[+-]?[0-9]+') GROUP BY ALL
)
SELECT bldg_id, column_name, if(value_text IS NULL, -2, coalesce(number, -1)) AS code
FROM ({_CELLS}) JOIN maps USING (column_name) LEFT JOIN mapped USING (column_name, value_text)
"""

BINARY_CODES = f"""
WITH cells AS (
    SELECT * FROM ({_CELLS})
    WHERE column_name IN (SELECT column_name FROM ({_planned_columns_sql("Binary")}))
       OR column_name IN ('in_wall_type', 'in_hvac_heating_efficiency')
), book AS (
    SELECT column_name, value_text, row_number() OVER (PARTITION BY column_name ORDER BY min(bldg_id)) AS number
    FROM cells JOIN ({_TRAINING}) USING (bldg_id) GROUP BY column_name, value_text
)
SELECT bldg_id, cells.column_name, coalesce(number, 0)::INT AS code,
       lpad(bin(code), length(bin(coalesce(k, 0)))::INT, '0') AS bits
FROM cells LEFT JOIN (SELECT column_name, count(*) AS k FROM book GROUP BY ALL) USING (column_name)
LEFT JOIN book ON book.column_name = cells.column_name AND book.value_text IS NOT DISTINCT FROM cells.value_text
"""

TARGET_CODES = f"""
SELECT bldg_id, column_name,
       CASE WHEN count(y) OVER same_value > 1 THEN (sum(y) OVER same_value + overall) / (count(y) OVER same_value + 1)
            ELSE overall END AS encoded
FROM (SELECT *, (SELECT avg(y) FROM ({_TRAINING})) AS overall FROM ({_CELLS}))
JOIN ({_planned_columns_sql("CatBoost")}) USING (column_name) LEFT JOIN ({_TRAINING}) USING (bldg_id)
WINDOW same_value AS (PARTITION BY column_name, value_text)
"""

_ENCODED = f"""
SELECT bldg_id, column_name AS feature, 'ordinal' AS encoder, code::DOUBLE AS x FROM ({ORDINAL_CODES})
UNION ALL SELECT bldg_id, column_name, 'target', encoded FROM ({TARGET_CODES})
UNION ALL SELECT bldg_id, column_name || '_' || digit, 'binary', bits[digit + 1]::DOUBLE
          FROM (SELECT *, unnest(range(length(bits))) AS digit FROM ({BINARY_CODES}))
"""

TRAINING_RANGES = f"""
SELECT feature, encoder, min(x) AS min_value, max(x) AS max_value, min(x) = max(x) AS dropped
FROM ({_ENCODED}) JOIN ({_TRAINING}) USING (bldg_id) GROUP BY ALL
"""

_NUMERIC_FEATURES = f"""
SELECT * FROM (
    SELECT bldg_id, COLUMNS('^in_(bedrooms|geometry_stories|geometry_building_number_units)')::DOUBLE, {FEATURES}
    FROM ({PREPARED_BASELINE}) LEFT JOIN ({CURRENT_CLIMATE}) ON in_county = gisjoin
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE bldg_id)))
"""

_SCALED = """(x - min(learned) OVER own) / if(
    min(learned) OVER own = max(learned) OVER own, 1, max(learned) OVER own - min(learned) OVER own) AS scaled"""

SCALED_NUMERIC_FEATURES = f"""
SELECT bldg_id, feature, subset, {_SCALED}
FROM (SELECT *, if(subset = 'train', x, NULL) AS learned FROM ({_NUMERIC_FEATURES}) JOIN ({HOT_COLD_SPLIT}) USING (bldg_id))
WINDOW own AS (PARTITION BY feature)
"""

FEATURE_MATRIX = f"""
SELECT bldg_id, feature, {_SCALED}
FROM (
    SELECT *, if(y IS NULL, NULL, x) AS learned
    FROM ({_ENCODED} UNION ALL SELECT bldg_id, feature, NULL, x FROM ({_NUMERIC_FEATURES}))
    LEFT JOIN ({_TRAINING}) USING (bldg_id)
)
WINDOW own AS (PARTITION BY feature)
QUALIFY encoder IS NULL OR min(learned) OVER own < max(learned) OVER own
"""
