-- Runs of consecutive months in which a generator is out of service.
WITH current AS (
  SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), out AS (
  SELECT plant_id, generator_id, period, coalesce(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) END, 0.0) AS mw,
         (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY period) AS run
  FROM current WHERE status = 'OS'
)
SELECT plant_id, generator_id, min(period) AS first_period, max(period) AS last_period, count(*) AS months,
       arg_max(mw, period) AS mw, max(period) = (SELECT max(period) FROM generator_snapshots) AS ongoing
FROM out GROUP BY plant_id, generator_id, run
