-- Year-end GW from the generator inventory beside the statement's year-end figure.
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
), inv_totals AS (
  SELECT year, source, sum(mw) / 1000.0 AS gw FROM mapped WHERE source <> 'Other' GROUP BY year, source
), sources(source) AS (
  VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal'), ('Pumped Storage'), ('Battery')
), inventory AS (
  SELECT y.year, s.source, t.gw AS inventory_gw
  FROM (SELECT DISTINCT year FROM mapped) y CROSS JOIN sources s
  LEFT JOIN inv_totals t ON t.year = y.year AND t.source = s.source
), rows AS (
  SELECT CAST(substr(CAST(YYYYMM AS VARCHAR), 1, 4) AS INTEGER) AS year,
         regexp_replace(Description, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS description, YYYYMM,
         CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(Value AS DOUBLE) END AS value
  FROM capacity_statements
  WHERE Value IS DISTINCT FROM 'Not Available'
), kept AS (
  SELECT * FROM rows WHERE NOT coalesce(lower(description) LIKE '%total%', false)
), last AS (
  SELECT year, description,
         arg_max(value, {'m': YYYYMM, 'v': value}) FILTER (WHERE value IS NOT NULL) AS value
  FROM kept GROUP BY year, description
), sourced AS (
  SELECT year,
         CASE regexp_replace(description, ' Electric Power Sector, Net Summer Capacity$', '')
           WHEN 'Coal' THEN 'Coal' WHEN 'Natural Gas' THEN 'Gas' WHEN 'Petroleum' THEN 'Oil'
           WHEN 'Conventional Hydroelectric Power' THEN 'Hydro' WHEN 'Nuclear' THEN 'Nuclear'
           WHEN 'Wind' THEN 'Wind' WHEN 'Solar' THEN 'Solar' WHEN 'Wood' THEN 'Wood/Waste'
           WHEN 'Waste' THEN 'Wood/Waste' WHEN 'Geothermal' THEN 'Geothermal'
           WHEN 'Hydroelectric Pumped Storage' THEN 'Pumped Storage' WHEN 'Battery Storage' THEN 'Battery'
         END AS source,
         coalesce(value, 0.0) AS value
  FROM last
), totals AS (
  SELECT year, source, sum(value) AS value FROM sourced WHERE source IS NOT NULL GROUP BY year, source
), figures AS (
  SELECT y.year, s.source, coalesce(t.value, 0.0) AS value
  FROM (SELECT DISTINCT year FROM kept) y
  CROSS JOIN (SELECT DISTINCT source FROM totals) s
  LEFT JOIN totals t ON t.year = y.year AND t.source = s.source
  WHERE y.year IN (SELECT year FROM totals)
)
SELECT coalesce(i.year, f.year) AS year, coalesce(i.source, f.source) AS source,
       i.inventory_gw, f.value AS statement_gw, i.inventory_gw - f.value AS diff
FROM inventory i FULL JOIN figures f ON i.year = f.year AND i.source = f.source
