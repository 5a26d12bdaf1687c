-- Year-end capacity shares per balancing authority (a null authority is its own group).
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
  SELECT p.balancing_authority, m.year, m.source, sum(m.mw) AS value
  FROM mapped m JOIN plants p ON p.plant_id = m.plant_id
  WHERE m.source <> 'Other'
  GROUP BY p.balancing_authority, m.year, m.source
), grid AS (
  SELECT y.balancing_authority, y.year, s.source, t.value
  FROM (SELECT DISTINCT balancing_authority, year FROM totals) y
  JOIN (SELECT DISTINCT balancing_authority, source FROM totals) s
    ON s.balancing_authority IS NOT DISTINCT FROM y.balancing_authority
  LEFT JOIN totals t ON t.balancing_authority IS NOT DISTINCT FROM y.balancing_authority
                    AND t.year = y.year AND t.source = s.source
), shares AS (
  SELECT *, sum(value) OVER (PARTITION BY balancing_authority, year) AS total FROM grid
)
SELECT balancing_authority, year, source, value / total AS share FROM shares WHERE total > 0
