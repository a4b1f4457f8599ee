"""DuckDB SQL queries for request validation and the datasets derived from requests."""

from hearthcast.plans.homes_sql import NEW_BASELINE, unpivot_inputs_sql
from hearthcast.plans.lookups_sql import GEOIDS
from hearthcast.plans.rules_sql import MODEL_FIELDS, NEWER_FIELDS, REQUIRED_FIELDS
from hearthcast.plans.traits_sql import EDGES, HEADERS, trait_to_field_sql
from hearthcast.plans.weather_sql import PERIODS

_BODIES = """
SELECT *, CASE WHEN json_valid(text) AND ltrim(text, E' \\t\\r\\n') ^@ '{' THEN text END AS body
FROM (SELECT DISTINCT *, coalesce(nullif(request_json, ''), '{}') AS text FROM estimate_requests)
"""

_ENTRIES = f"""
SELECT request_id, entry.key AS field, entry.type AS kind, json_extract_string(entry.value, '$') AS value_text,
       field NOT IN ('geoid', 'year_range', 'num_samples') AS is_fact
FROM ({_BODIES}), json_each(body) entry
QUALIFY row_number() OVER (PARTITION BY request_id, entry.key ORDER BY entry.id DESC) = 1
"""

CHECKED_REQUESTS = f"""
WITH stated AS (
    SELECT request_id,
           max(value_text) FILTER (field = 'year_range' AND kind = 'VARCHAR') AS period,
           bool_or(field = 'num_samples') AS has_samples,
           max(TRY_CAST(value_text AS INT)) FILTER (field = 'num_samples' AND kind IN ('BIGINT', 'UBIGINT')) AS samples,
           bool_or(field = 'geoid') AS has_geoid,
           max(value_text) FILTER (field = 'geoid' AND kind = 'VARCHAR') AS geoid,
           count(*) FILTER (is_fact) AS facts,
           bool_or(kind <> 'VARCHAR' OR field NOT IN ({MODEL_FIELDS}) OR field IN {NEWER_FIELDS})
               FILTER (is_fact) AS bad_fact
    FROM ({_ENTRIES}) GROUP BY request_id
)
SELECT request_id, sent_at, measure_costs, period, coalesce(samples, 100) AS homes,
       county_and_puma AS place, gisjoin, facts,
       CASE WHEN body IS NULL THEN 'bad_json'
            WHEN period IS NULL OR NOT list_contains({PERIODS}, period) THEN 'bad_period'
            WHEN has_samples AND coalesce(samples, 0) < 1 THEN 'bad_samples'
            WHEN NOT has_geoid THEN 'no_geoid'
            WHEN county_and_puma IS NULL THEN 'unknown_geoid'
            WHEN bad_fact THEN 'bad_fact' ELSE 'ok' END AS status
FROM ({_BODIES}) LEFT JOIN stated USING (request_id) LEFT JOIN ({GEOIDS}) USING (geoid)
"""

ACCEPTED_REQUESTS = f"SELECT * FROM ({CHECKED_REQUESTS}) WHERE status = 'ok'"

VALIDATED_REQUESTS = f"""
SELECT request_id, status, if(status = 'ok', period, NULL) AS year_range, if(status = 'ok', homes, NULL) AS num_samples,
       if(status = 'ok', place, NULL) AS county_and_puma, if(status = 'ok', facts, NULL)::INT AS n_facts
FROM ({CHECKED_REQUESTS})
"""

DAILY_COUNTS = f"""
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_day, status, count(*) AS n_requests,
       sum(if(status = 'ok', homes, 0))::BIGINT AS n_homes
FROM ({CHECKED_REQUESTS}) GROUP BY ALL
"""

_REQUEST_TRAITS = (
    f"SELECT request_id, field, value_text FROM ({_ENTRIES}) WHERE is_fact"
)

SEED_HOMES = f"""
WITH accepted AS ({ACCEPTED_REQUESTS}), known AS (
    SELECT *, unnest(['2022_1', '2024_1']) AS release_code
    FROM ({_REQUEST_TRAITS} UNION ALL SELECT request_id, 'in.county_and_puma', place FROM accepted)
), joined AS (
    SELECT request_id, release_code, string_agg(field || '=' || CASE
        WHEN release_code = '2022_1' AND field = 'in.hvac_heating_type' AND value_text = 'Non-Ducted Heat Pump'
        THEN 'Ducted Heat Pump' ELSE value_text END, '|' ORDER BY field) AS facts
    FROM known GROUP BY ALL
)
SELECT request_id, release_code, unnest(range(homes)) AS bldg_id, joined.facts
FROM accepted JOIN joined USING (request_id)
"""

DRAW_PLANS = f"""
WITH RECURSIVE headers AS ({HEADERS}),
edges AS (SELECT *, {trait_to_field_sql("parent")} AS parent_field FROM ({EDGES})),
requests AS (
    SELECT request_id,
           list_sort(coalesce(list(field) FILTER (field IS NOT NULL), []) || ['in.county_and_puma']) AS known
    FROM ({ACCEPTED_REQUESTS}) LEFT JOIN ({_REQUEST_TRAITS}) USING (request_id) GROUP BY request_id
), needed(known, release_code, trait) AS (
    SELECT known, release_code, trait
    FROM (SELECT DISTINCT known, unnest(['2022_1', '2024_1']) AS release_code FROM requests)
    JOIN headers USING (release_code) JOIN ({REQUIRED_FIELDS}) USING (release_code, field)
    WHERE NOT list_contains(known, field)
    UNION
    SELECT known, release_code, parent FROM needed JOIN edges USING (release_code, trait)
    WHERE NOT list_contains(known, parent_field)
), walks(known, release_code, origin, trait, steps) AS (
    SELECT known, release_code, trait, trait, 0 FROM needed
    UNION
    SELECT known, release_code, origin, parent, steps + 1 FROM walks JOIN edges USING (release_code, trait)
    WHERE NOT list_contains(known, parent_field) AND steps < (SELECT count(*) FROM headers)
), levels AS (
    SELECT known, release_code, origin,
           CASE WHEN count(*) = count(file_name) AND max(steps) < (SELECT count(*) FROM headers)
                THEN max(steps) END AS draw_level
    FROM walks LEFT JOIN headers USING (release_code, trait) GROUP BY known, release_code, origin
)
SELECT request_id, release_code, origin AS trait, draw_level FROM requests JOIN levels USING (known)
"""

MATCHING_PAIRS = f"""
SELECT request_id, bldg_id, out_electricity_kwh, out_site_energy_kwh
FROM ({ACCEPTED_REQUESTS})
LEFT JOIN (
    SELECT request_id, list(field[4:] || '=' || value_text) AS wanted FROM ({_REQUEST_TRAITS}) GROUP BY ALL
) USING (request_id)
JOIN (
    SELECT bldg_id, gisjoin, out_electricity_kwh, out_site_energy_kwh,
           list(column_name[4:] || '=' || value_text) AS held
    FROM ({unpivot_inputs_sql(f"SELECT *, in_county AS gisjoin FROM ({NEW_BASELINE})")}) GROUP BY ALL
) USING (gisjoin)
WHERE wanted IS NULL OR list_has_all(held, wanted)
"""

MATCHING_HOMES = f"""
SELECT request_id, gisjoin, count(bldg_id) AS n_matching,
       avg(out_electricity_kwh) AS mean_electricity_kwh, avg(out_site_energy_kwh) AS mean_site_energy_kwh
FROM ({ACCEPTED_REQUESTS}) LEFT JOIN ({MATCHING_PAIRS}) USING (request_id) GROUP BY ALL
"""
