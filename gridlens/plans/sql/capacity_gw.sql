-- Year-end national GW per December year for each source above 0 in some year.
WITH current AS (
  SELECT * FROM generator_snapshots WHERE period LIKE '%-12'
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT plant_id, generator_id, period, stateid, technology,
         CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE technology
           WHEN 'Coal Integrated Gasification Combined Cycle' THEN 'Coal'
           WHEN 'Conventional Steam Coal' THEN 'Coal'
           WHEN 'Conventional Hydroelectric' THEN 'Hydro'
           WHEN 'Natural Gas Fired Combined Cycle' THEN 'Gas'
           WHEN 'Natural Gas Fired Combustion Turbine' THEN 'Gas'
           WHEN 'Natural Gas Internal Combustion Engine' THEN 'Gas'
           WHEN 'Natural Gas Steam Turbine' THEN 'Gas'
           WHEN 'Natural Gas with Compressed Air Storage' THEN 'Gas'
           WHEN 'Petroleum Coke' THEN 'Oil'
           WHEN 'Petroleum Liquids' THEN 'Oil'
           WHEN 'Nuclear' THEN 'Nuclear'
           WHEN 'Offshore Wind Turbine' THEN 'Wind'
           WHEN 'Onshore Wind Turbine' THEN 'Wind'
           WHEN 'Solar Photovoltaic' THEN 'Solar'
           WHEN 'Solar Thermal with Energy Storage' THEN 'Solar'
           WHEN 'Solar Thermal without Energy Storage' THEN 'Solar'
           WHEN 'Wood/Wood Waste Biomass' THEN 'Wood/Waste'
           WHEN 'Geothermal' THEN 'Geothermal'
           WHEN 'Hydroelectric Pumped Storage' THEN 'Pumped Storage'
           WHEN 'Battery Energy Storage' THEN 'Battery'
           WHEN 'Batteries' THEN 'Battery'
           ELSE 'Other' END AS source,
         CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) ELSE 0.0 END AS mw
  FROM current
), totals AS (
  SELECT year, source, sum(mw) / 1000.0 AS gw FROM mapped WHERE source <> 'Other' GROUP BY year, source
), sources(source) AS (
  VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal'), ('Pumped Storage'), ('Battery')
), grid AS (
  SELECT y.year, s.source, t.gw
  FROM (SELECT DISTINCT year FROM mapped) y CROSS JOIN sources s
  LEFT JOIN totals t ON t.year = y.year AND t.source = s.source
)
SELECT year, source, gw FROM grid
WHERE source IN (SELECT source FROM totals GROUP BY source HAVING max(gw) > 0)
