-- Yearly capacity factor per plant: generation over monthly capacity x days x 24.
WITH gen AS (
  SELECT plant_id, CAST(substr(period, 1, 4) AS INTEGER) AS year, sum(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END) AS generation_mwh
  FROM (SELECT * FROM generation_records WHERE fueltypeid <> 'ALL'
        QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1)
  GROUP BY ALL
), cap_month AS (
  SELECT plant_id, period, sum(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) ELSE 0.0 END) AS mw
  FROM (SELECT * FROM generator_snapshots
        QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1)
  GROUP BY ALL
), cap AS (
  SELECT plant_id, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         sum(mw * day(last_day(CAST(strptime(period || '-01', '%Y-%m-%d') AS DATE))) * 24) AS capacity_mwh
  FROM cap_month GROUP BY ALL
)
SELECT g.plant_id, g.year, g.generation_mwh, c.capacity_mwh,
       CASE WHEN c.capacity_mwh <> 0 THEN g.generation_mwh / c.capacity_mwh END AS factor
FROM gen g JOIN cap c ON c.plant_id = g.plant_id AND c.year = g.year
