"""DuckDB SQL queries for simulated energy use, energy and dollar savings, and payback periods."""

from hearthcast.plans.homes_sql import BASELINE_HOMES, NEW_BASELINE
from hearthcast.plans.lookups_sql import UTILITY_RATES
from hearthcast.plans.requests_sql import ACCEPTED_REQUESTS
from hearthcast.plans.rules_sql import CHECKED_UPGRADE_ROWS, UPGRADES

_FUEL_RATE = """CASE in_heating_fuel WHEN 'Natural Gas' THEN gas_per_therm WHEN 'Fuel Oil' THEN oil_per_therm
    WHEN 'Propane' THEN propane_per_therm ELSE 0 END"""

_QUARTILE_AGGS = """quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q75,
    q75 - median AS error_plus, median - q25 AS error_minus"""

_THERMS_SAVED = (
    "(out_site_energy_kwh_savings - out_electricity_kwh_savings) * 0.0341214116"
)

HOME_TARIFFS = f"""
SELECT release_code, bldg_id, in_state, electricity_per_kwh, {_FUEL_RATE} AS fuel_per_therm
FROM ({BASELINE_HOMES}) JOIN ({UTILITY_RATES}) ON in_state = state_code
"""

BASELINE_USE = f"""
SELECT in_county, fuel, count(*) AS n, sum(x) AS total_use, avg(x) AS mean_use, stddev_samp(x) AS std_use, {_QUARTILE_AGGS}
FROM (
    SELECT in_county, unnest(['electricity', 'other_fuel']) AS fuel,
           unnest([out_electricity_kwh, (out_site_energy_kwh - out_electricity_kwh) * 0.0341214116]) AS x
    FROM ({NEW_BASELINE})
) WHERE in_county IS NOT NULL AND x IS NOT NULL GROUP BY in_county, fuel
"""

ENERGY_SAVINGS = f"""
SELECT measure_id, in_state, fuel, count(x) AS n, {_QUARTILE_AGGS}
FROM (
    SELECT measure_id, in_state, unnest(['electricity', 'other_fuel']) AS fuel,
           unnest(if(applies, [out_electricity_kwh_savings, {_THERMS_SAVED}], [NULL, NULL])) AS x
    FROM ({CHECKED_UPGRADE_ROWS})
) GROUP BY measure_id, in_state, fuel
"""

HOME_DOLLAR_SAVINGS = f"""
SELECT measure_id, bldg_id, in_county,
       out_electricity_kwh_savings AS electricity_kwh, {_THERMS_SAVED} AS other_fuel_therms,
       electricity_kwh * electricity_per_kwh + other_fuel_therms * {_FUEL_RATE} AS dollars
FROM ({CHECKED_UPGRADE_ROWS}) JOIN ({UTILITY_RATES}) ON in_state = state_code
WHERE applies AND out_electricity_kwh_savings IS NOT NULL AND out_site_energy_kwh_savings IS NOT NULL
"""

COUNTY_DOLLAR_SAVINGS = f"""
SELECT measure_id, in_county, count(*) AS n, {_QUARTILE_AGGS}
FROM (SELECT *, dollars AS x FROM ({HOME_DOLLAR_SAVINGS})) WHERE in_county IS NOT NULL AND x IS NOT NULL
GROUP BY measure_id, in_county
"""

PAYBACK = f"""
WITH costs AS (
    SELECT request_id, gisjoin AS in_county, entered.measure_code, arg_max(entered.dollars, entry_no) AS cost_dollars
    FROM (
        SELECT *, unnest(measure_costs) AS entered, generate_subscripts(measure_costs, 1) AS entry_no
        FROM ({ACCEPTED_REQUESTS})
    ) WHERE entered.dollars IS NOT NULL GROUP BY ALL
)
SELECT request_id, measure_id, cost_dollars, median AS median_dollars, cost_dollars / median AS payback_years,
       CASE WHEN error_plus >= 1e-6 THEN cost_dollars / error_plus END AS band_plus,
       CASE WHEN error_minus >= 1e-6 THEN cost_dollars / error_minus END AS band_minus
FROM costs JOIN ({UPGRADES}) USING (measure_code) JOIN ({COUNTY_DOLLAR_SAVINGS}) USING (measure_id, in_county)
WHERE median > 0
"""
