-- Runs of consecutive months in which a generator keeps its status, technology and capacity.
WITH current AS (
  SELECT plant_id, generator_id, period, status, technology, CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) END AS capacity_mw,
         (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) AS month
  FROM (SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1)
), runs AS (
  SELECT *, month - row_number() OVER (
           PARTITION BY plant_id, generator_id, status, technology, capacity_mw ORDER BY month) AS run
  FROM current
)
SELECT plant_id, generator_id, min(period) AS valid_from, max(period) AS valid_to, count(*) AS months,
       status, technology, capacity_mw, max(period) = (SELECT max(period) FROM generator_snapshots) AS ongoing
FROM runs GROUP BY plant_id, generator_id, status, technology, capacity_mw, run
