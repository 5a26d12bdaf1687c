-- Months whose current generator rating differs from the generator's previous month with a known rating.
WITH current AS (
  SELECT plant_id, generator_id, period,
         CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) END AS mw
  FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), stepped AS (
  SELECT plant_id, generator_id, period, mw,
         lag(period) OVER (PARTITION BY plant_id, generator_id ORDER BY period) AS previous_period,
         lag(mw) OVER (PARTITION BY plant_id, generator_id ORDER BY period) AS previous_mw
  FROM current WHERE mw IS NOT NULL
)
SELECT plant_id, generator_id, period, previous_period, previous_mw, mw, mw - previous_mw AS change
FROM stepped
WHERE previous_mw IS NOT NULL AND mw <> previous_mw
