-- Per plant and month: current generators, their MW and how many are operating.
WITH current AS (
  SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
)
SELECT plant_id, period, count(*) AS generators,
       sum(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) ELSE 0.0 END) AS mw,
       count(*) FILTER (WHERE status = 'OP') AS operating
FROM current GROUP BY plant_id, period
