"""DuckDB SQL queries for parsing and evaluating upgrade rules.

Each expression tree is flattened into leaf nodes, each with its path of ancestor operators. The leaves are evaluated
with three-valued logic (0 false, 1 unknown, 2 true) and reduced bottom-up, one level at a time.
"""

from hearthcast.plans.homes_sql import BASELINE_HOMES, unpivot_inputs_sql
from hearthcast.plans.traits_sql import trait_to_field_sql
from hearthcast.plans.weather_sql import ALL_HOMES

UPGRADES = "SELECT measure_id, release_code, measure_code FROM measure_list WHERE measure_name <> 'Baseline'"

_BLOCKS = """
SELECT measure_id, release_code, measure_code, block_no,
       CASE WHEN json_valid(block_json) THEN block_json::JSON END AS block,
       CASE WHEN json_type(block, '$.package_apply_logic') <> 'NULL'
            THEN json_extract(block, '$.package_apply_logic') END AS package_logic
FROM measure_list LEFT JOIN upgrade_rules USING (measure_info_file, upgrade_name)
WHERE measure_name <> 'Baseline'
QUALIFY row_number() OVER (PARTITION BY measure_id ORDER BY block_no DESC) = 1
"""

_LOGIC_OPTIONS = f"""
SELECT measure_id, release_code, option_no::INT AS option_no, json_extract_string(entry, '$.option') AS option_text,
       json_extract(entry, '$.apply_logic') AS logic,
       CASE WHEN json_type(logic) = 'ARRAY' THEN json_extract(logic, '$[0]') ELSE logic END AS first_logic
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS option_no
    FROM (SELECT *, json_extract(block, '$.options[*]') AS entries FROM ({_BLOCKS}))
)
WHERE logic::VARCHAR NOT IN ('null', '[]')
"""

RULE_CATALOG = f"""
SELECT measure_id, release_code, measure_code, block_no,
       coalesce(json_array_length(block, '$.options'), 0)::INT AS n_options,
       (SELECT count(*) FROM ({_LOGIC_OPTIONS}) o WHERE o.measure_id = b.measure_id)::INT AS n_logic_options,
       package_logic IS NOT NULL AS has_package_logic
FROM ({_BLOCKS}) b
"""

_LEAVES = f"""
WITH RECURSIVE nodes(measure_id, release_code, reading, option_no, path, operator, children, node) AS (
    SELECT measure_id, release_code, reading, option_no, []::VARCHAR[], 'and', [statement], NULL::JSON
    FROM (
        SELECT measure_id, release_code, 'first' AS reading, option_no, first_logic AS statement FROM ({_LOGIC_OPTIONS})
        UNION ALL SELECT measure_id, release_code, 'all', option_no, logic FROM ({_LOGIC_OPTIONS})
        UNION ALL SELECT measure_id, release_code, 'package', 0, coalesce(package_logic, '[]') FROM ({_BLOCKS})
    )
    UNION ALL
    SELECT measure_id, release_code, reading, option_no, path || [operator || child_no], own,
           CASE WHEN json_type(child) = 'ARRAY' THEN json_extract(child, '$[*]')
                WHEN own = 'and' THEN json_extract(child, '$.and[*]')
                WHEN own = 'or' THEN json_extract(child, '$.or[*]')
                WHEN own = 'not' THEN [json_extract(child, '$.not')] ELSE [] END,
           child
    FROM (
        SELECT *, CASE WHEN json_type(child) = 'ARRAY' THEN 'and' ELSE json_keys(child)[1] END AS own
        FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS child_no FROM nodes)
    )
)
SELECT measure_id, release_code, reading, option_no, path, operator,
       if(json_type(node) = 'VARCHAR' AND contains(node::VARCHAR, '|'), json_extract_string(node, '$'), NULL) AS leaf,
       string_split(leaf, '|')[1] AS trait, {trait_to_field_sql("trait")} AS field, leaf[instr(leaf, '|') + 1:] AS wanted
FROM nodes WHERE len(children) = 0
"""

RULE_FIELDS = f"""
SELECT measure_id, trait, release_code, field, count(*)::INT AS n_leaves,
       string_agg(DISTINCT wanted, '|' ORDER BY wanted) AS value_list
FROM ({_LEAVES}) WHERE reading = 'first' AND leaf IS NOT NULL GROUP BY ALL
"""

MODEL_FIELDS = (
    "SELECT field_name FROM column_plan WHERE keep_for_model IN ('Yes', 'Split')"
)
NEWER_FIELDS = """('in.duct_location', 'in.household_has_tribal_persons', 'in.duct_leakage_and_insulation',
    'in.clothes_washer_usage_level', 'in.clothes_dryer_usage_level', 'in.cooking_range_usage_level',
    'in.refrigerator_usage_level')"""

REQUIRED_FIELDS = f"""
SELECT release_code, field, field IN ({MODEL_FIELDS}) AS in_plan, bool_or(tested) AS in_rules
FROM (
    SELECT release_code, field, true AS tested FROM ({RULE_FIELDS}) WHERE release_code IN ('2022_1', '2024_1')
    UNION ALL SELECT unnest(['2022_1', '2024_1']), field_name, false
              FROM ({MODEL_FIELDS} UNION ALL SELECT 'in.county_and_puma')
    UNION ALL SELECT '2022_1', 'in.ducts', false
)
WHERE release_code = '2024_1' OR field NOT IN {NEWER_FIELDS}
GROUP BY release_code, field
"""


def _evaluate_options_sql(homes_sql: str, interpretations: str) -> str:
    """Build SQL that evaluates every option for each row of ``homes_sql``, a query of homes with a ``measure_id``."""
    return f"""
    WITH RECURSIVE leaves AS (SELECT * FROM ({_LEAVES}) WHERE reading IN ({interpretations})),
    folded(level, measure_id, bldg_id, reading, option_no, path, truth) AS (
        SELECT (SELECT max(len(path)) FROM leaves), measure_id, bldg_id, reading, option_no, path,
               CASE operator WHEN 'and' THEN 2 WHEN 'or' THEN 0 ELSE coalesce(2 * (value_text = wanted)::INT, 1) END
        FROM (SELECT *, 'in_' || field[4:] AS column_name FROM leaves)
        JOIN (SELECT measure_id, bldg_id FROM ({homes_sql})) USING (measure_id)
        LEFT JOIN ({unpivot_inputs_sql(homes_sql)}) USING (measure_id, bldg_id, column_name)
        UNION ALL
        SELECT level - 1, measure_id, bldg_id, reading, option_no, path[:level - 1],
               CASE min(path[level][1]) WHEN 'o' THEN max(truth) WHEN 'n' THEN 2 - max(truth) ELSE min(truth) END
        FROM folded WHERE level > 0 GROUP BY ALL
    )
    SELECT measure_id, bldg_id, reading, option_no, truth FROM folded WHERE level = 0
    """


def _applicability_sql(homes_sql: str) -> str:
    return f"""
    SELECT homes.*, coalesce(best = 2, false) AS applies
    FROM ({homes_sql}) homes
    LEFT JOIN (SELECT measure_id, bldg_id, max(truth) AS best FROM ({_evaluate_options_sql(homes_sql, "'first'")}) GROUP BY ALL)
        USING (measure_id, bldg_id)
    """


_BASELINE_BY_MEASURE = f"SELECT measure_id, h.* FROM ({BASELINE_HOMES}) h JOIN ({UPGRADES}) USING (release_code)"

CHECKED_UPGRADE_ROWS = _applicability_sql(
    f"FROM ({ALL_HOMES}) JOIN ({UPGRADES}) USING (release_code, measure_code)"
)

APPLICABILITY = f"SELECT release_code, bldg_id, measure_id, applies FROM ({_applicability_sql(_BASELINE_BY_MEASURE)})"

APPLICABILITY_BY_STATE = f"""
SELECT measure_id, in_state, count(*) AS n_homes, count(*) FILTER (applies) AS n_applicable,
       n_applicable / n_homes AS applicability
FROM ({_applicability_sql(_BASELINE_BY_MEASURE)}) GROUP BY measure_id, in_state
"""

OPTION_OUTCOME_COUNTS = f"""
SELECT measure_id, option_no, option_text,
       count(*) FILTER (truth = 2) AS n_true, count(*) FILTER (truth = 0) AS n_false,
       count(*) FILTER (truth = 1) AS n_unknown, count(*) FILTER (truth = 2 AND true_options = 1) AS n_sole
FROM ({_LOGIC_OPTIONS}) LEFT JOIN (
    SELECT *, count(*) FILTER (truth = 2) OVER (PARTITION BY measure_id, bldg_id) AS true_options
    FROM ({_evaluate_options_sql(_BASELINE_BY_MEASURE, "'first'")})
) USING (measure_id, option_no)
GROUP BY ALL
"""

RULE_INTERPRETATION_COMPARISON = f"""
SELECT measure_id, count(bldg_id) AS n_homes, count(*) FILTER (by_first) AS n_first, count(*) FILTER (by_all) AS n_all,
       count(*) FILTER (by_all AND by_package) AS n_package
FROM ({UPGRADES}) LEFT JOIN (
    SELECT measure_id, bldg_id, bool_or(truth = 2 AND reading = 'first') AS by_first,
           bool_or(truth = 2 AND reading = 'all') AS by_all, bool_or(truth = 2 AND reading = 'package') AS by_package
    FROM ({_evaluate_options_sql(_BASELINE_BY_MEASURE, "'first', 'all', 'package'")}) GROUP BY ALL
) USING (measure_id)
GROUP BY ALL
"""
