"""DuckDB SQL queries for the trait catalogue, probabilities and dependencies."""

from hearthcast.plans.homes_sql import BASELINE_HOMES, unpivot_inputs_sql
from hearthcast.plans.weather_sql import DECIMAL_PATTERN


def trait_to_field_sql(trait: str) -> str:
    camel_case_split = rf"regexp_replace(replace({trait}, '::', '/'), '([a-z0-9])([A-Z])', '\1_\2', 'g')"
    acronym_split = (
        rf"regexp_replace({camel_case_split}, '([A-Z])([A-Z][a-z])', '\1_\2', 'g')"
    )
    return f"'in.' || lower(translate({acronym_split}, '- ', '__'))"


HEADERS = f"""
SELECT release_code, file_name, string_split(file_name, '.')[1] AS trait, {trait_to_field_sql("trait")} AS field,
       string_split(line_text, chr(9)) AS header,
       [cell[12:] FOR cell IN header IF cell ^@ 'Dependency='] AS parents,
       [cell[8:] FOR cell IN header IF cell ^@ 'Option='] AS options
FROM trait_lines WHERE line_no = 1
"""

CATALOG = f"""
SELECT release_code, file_name, trait, field,
       CASE WHEN len(parents) > 0 THEN array_to_string(parents, '|') END AS dependencies,
       CASE WHEN len(options) > 0 THEN array_to_string(options, '|') END AS option_list
FROM ({HEADERS})
"""

_CELLS = f"""
SELECT release_code, file_name, line_no, unnest(header) AS heading, generate_subscripts(header, 1) AS cell_no,
       unnest(list_resize(string_split(line_text, chr(9)), len(header), '')) AS cell
FROM trait_lines JOIN ({HEADERS}) USING (release_code, file_name)
WHERE line_no > 1 AND line_text <> '' AND NOT line_text ^@ '#'
"""

DATA_LINES = f"""
SELECT release_code, file_name, line_no,
       coalesce(string_agg(cell, '|' ORDER BY cell_no) FILTER (heading ^@ 'Dependency='), '') AS parent_values,
       coalesce(string_agg(cell, '|' ORDER BY cell_no) FILTER (heading ^@ 'Option='), '') AS weights
FROM ({_CELLS}) GROUP BY ALL
"""

PROBABILITIES = f"""
WITH weighted AS (
    SELECT release_code, file_name, parent_values, heading[8:] AS option_text,
           (row_number() OVER (PARTITION BY release_code, file_name, line_no ORDER BY cell_no))::INT AS option_no,
           CASE WHEN regexp_full_match(cell, {DECIMAL_PATTERN}) THEN TRY_CAST(cell AS DOUBLE) END AS weight
    FROM ({_CELLS})
    JOIN (SELECT release_code, file_name, parent_values, min(line_no) AS line_no FROM ({DATA_LINES}) GROUP BY ALL)
        USING (release_code, file_name, line_no)
    WHERE heading ^@ 'Option='
)
SELECT release_code, file_name, parent_values, option_no, option_text,
       weight / sum(weight) OVER one_line AS probability,
       sum(weight) OVER (one_line ORDER BY option_no) / sum(weight) OVER one_line AS cumulative
FROM weighted WINDOW one_line AS (PARTITION BY release_code, file_name, parent_values)
QUALIFY weight > 0 AND bool_and(coalesce(weight >= 0, false)) OVER one_line
"""

EDGES = f"SELECT release_code, trait, unnest(parents) AS parent FROM ({HEADERS})"

DEPENDENCY_LEVELS = f"""
WITH RECURSIVE headers AS ({HEADERS}), edges AS ({EDGES}),
walks(release_code, trait, ancestor, steps) AS (
    SELECT release_code, trait, parent, 1 FROM edges
    UNION
    SELECT w.release_code, w.trait, e.parent, steps + 1
    FROM walks w JOIN edges e ON e.release_code = w.release_code AND e.trait = w.ancestor
    WHERE steps <= (SELECT count(*) FROM headers)
), sound AS (
    SELECT release_code, trait AS ancestor, true AS is_sound FROM headers
    EXCEPT SELECT release_code, trait, true FROM walks WHERE trait = ancestor
)
SELECT release_code, file_name, trait,
       CASE WHEN bool_or(trait = ancestor) THEN 'cycle' WHEN count(ancestor) > count(is_sound) THEN 'blocked'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN coalesce(max(steps), 0) END AS draw_level,
       string_agg(DISTINCT ancestor, '|' ORDER BY ancestor) AS ancestors
FROM headers LEFT JOIN walks USING (release_code, trait) LEFT JOIN sound USING (release_code, ancestor)
GROUP BY release_code, file_name, trait
"""

HOME_PARENT_VALUES = f"""
SELECT release_code, file_name, bldg_id, string_agg(value_text, '|' ORDER BY parent_no) AS parent_values
FROM (
    SELECT *, 'in_' || ({trait_to_field_sql("parent")})[4:] AS column_name
    FROM (
        SELECT release_code, file_name, len(parents) AS n_parents, unnest(parents) AS parent,
               generate_subscripts(parents, 1) AS parent_no
        FROM ({HEADERS})
    )
) JOIN ({unpivot_inputs_sql(BASELINE_HOMES)}) USING (release_code, column_name)
GROUP BY release_code, file_name, bldg_id, n_parents HAVING count(value_text) = n_parents
"""

PARENT_COMBINATIONS = f"""
SELECT release_code, file_name, parent_values, n_homes, coalesce(covered, false) AS covered
FROM (SELECT release_code, file_name, parent_values, count(*) AS n_homes FROM ({HOME_PARENT_VALUES}) GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT release_code, file_name, parent_values, true AS covered FROM ({PROBABILITIES}))
    USING (release_code, file_name, parent_values)
"""
