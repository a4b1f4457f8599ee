"""DuckDB SQL queries for benchmark model metrics."""

from hearthcast.plans.homes_sql import HOT_COLD_SPLIT, LABELLED_HOMES, NEW_BASELINE

BENCHMARK_METRICS = f"""
SELECT measure_code, fuel, subset, count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(mse) AS rmse,
       CASE WHEN min(y) < max(y) THEN 1 - mse / var_pop(y) END AS r2,
       avg((ln(1 + greatest(y, 0)) - ln(1 + greatest(p, 0))) ^ 2) AS msle
FROM (
    SELECT *, coalesce(avg(learned) OVER (PARTITION BY measure_code, fuel, in_geometry_floor_area, in_heating_fuel),
                       avg(learned) OVER (PARTITION BY measure_code, fuel), 0) AS p
    FROM (
        SELECT *, target_kwh AS y, if(bldg_id % 4 = 0, 'test', 'train') AS subset,
               if(subset = 'train', y, NULL) AS learned
        FROM ({LABELLED_HOMES})
    )
) GROUP BY measure_code, fuel, subset
"""

BENCHMARK_COMPARISON = f"""
WITH predicted AS (
    SELECT subset, label_kwh AS y, avg(learned) OVER () AS overall,
           coalesce(avg(learned) OVER (PARTITION BY in_geometry_floor_area), overall) AS by_floor_area,
           coalesce(avg(learned) OVER (PARTITION BY in_climate_zone), overall) AS by_climate_zone
    FROM (SELECT *, if(subset = 'train', label_kwh, NULL) AS learned FROM ({HOT_COLD_SPLIT}))
    JOIN ({NEW_BASELINE}) USING (bldg_id)
), scores AS (
    SELECT subset, model, avg((ln(1 + y) - ln(1 + p)) ^ 2) AS msle, sqrt(avg((y - p) ^ 2)) AS rmse,
           CASE WHEN min(y) < max(y) THEN round(1 - avg((y - p) ^ 2) / var_pop(y), 9) END AS r2
    FROM predicted UNPIVOT INCLUDE NULLS (p FOR model IN (overall, by_floor_area, by_climate_zone)) GROUP BY ALL
)
SELECT subset, metric, max(score) FILTER (model = 'overall') AS overall,
       max(score) FILTER (model = 'by_floor_area') AS by_floor_area,
       max(score) FILTER (model = 'by_climate_zone') AS by_climate_zone
FROM scores UNPIVOT INCLUDE NULLS (score FOR metric IN (msle, rmse, r2)) GROUP BY ALL
"""
