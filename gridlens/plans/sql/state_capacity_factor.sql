-- Per state, year and source: current generation over inventory capacity hours (monthly MW x days x 24).
WITH gen_current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), gen AS (
  SELECT location AS state, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         sum(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN CAST(generation AS DOUBLE) ELSE 0.0 END) AS generation_mwh
  FROM gen_current GROUP BY ALL
), cap_current AS (
  SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), cap AS (
  SELECT stateid AS state, CAST(substr(period, 1, 4) AS INTEGER) AS year,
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
         sum(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) ELSE 0.0 END
             * day(last_day(CAST(strptime(period || '-01', '%Y-%m-%d') AS DATE))) * 24) AS capacity_mwh
  FROM cap_current GROUP BY ALL
)
SELECT g.state, g.year, g.source, g.generation_mwh, c.capacity_mwh,
       CASE WHEN c.capacity_mwh <> 0 THEN g.generation_mwh / c.capacity_mwh END AS factor
FROM gen g JOIN cap c ON c.state = g.state AND c.year = g.year AND c.source = g.source
