-- Final state of the streamed current generator-month table.
SELECT period, plant_id, generator_id, technology,
       CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) END AS capacity_mw, fetched_at
FROM generator_snapshots
QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
