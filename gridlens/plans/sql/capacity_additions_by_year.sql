-- New capacity per year and source from each generator's first month, except the inventory's first month.
WITH current AS (
  SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), edge AS (
  SELECT * FROM current
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY period ASC) = 1
)
SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year,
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
       count(*) AS generators,
       sum(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) ELSE 0.0 END) AS mw
FROM edge WHERE period <> '2008-01'
GROUP BY ALL
