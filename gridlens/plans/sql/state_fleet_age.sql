-- Capacity-weighted mean age of operating generators per state, December year and source.
WITH aged AS (
  SELECT stateid, CAST(substr(period, 1, 4) AS INTEGER) AS year, coalesce(CASE WHEN regexp_full_match(coalesce(net_summer_capacity_mw, net_summer_capacity), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(coalesce(net_summer_capacity_mw, net_summer_capacity) AS DOUBLE) END, 0.0) AS mw,
         CASE WHEN technology IN ('Coal Integrated Gasification Combined Cycle', 'Conventional Steam Coal') THEN 'Coal'
         WHEN technology IN ('Conventional Hydroelectric') THEN 'Hydro'
         WHEN technology IN ('Natural Gas Fired Combined Cycle', 'Natural Gas Fired Combustion Turbine', 'Natural Gas Internal Combustion Engine', 'Natural Gas Steam Turbine', 'Natural Gas with Compressed Air Storage') THEN 'Gas'
         WHEN technology IN ('Petroleum Coke', 'Petroleum Liquids') THEN 'Oil'
         WHEN technology IN ('Nuclear') THEN 'Nuclear'
         WHEN technology IN ('Offshore Wind Turbine', 'Onshore Wind Turbine') THEN 'Wind'
         WHEN technology IN ('Solar Photovoltaic', 'Solar Thermal with Energy Storage', 'Solar Thermal without Energy Storage') THEN 'Solar'
         WHEN technology IN ('Wood/Wood Waste Biomass') THEN 'Wood/Waste'
         WHEN technology IN ('Geothermal') THEN 'Geothermal'
         WHEN technology IN ('Hydroelectric Pumped Storage') THEN 'Pumped Storage'
         WHEN technology IN ('Battery Energy Storage', 'Batteries') THEN 'Battery' END AS source,
         CASE WHEN regexp_full_match(operating_year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
              THEN (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - (CAST(substr(operating_year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(operating_year_month, 6, 2) AS INTEGER)) END AS months
  FROM (SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1)
  WHERE period LIKE '%-12' AND status = 'OP'
)
SELECT stateid, year, source, count(*) AS generators, sum(mw) AS mw,
       CASE WHEN sum(mw) <> 0 THEN sum(months / 12.0 * mw) / sum(mw) END AS mean_age
FROM aged WHERE source IS NOT NULL AND months >= 0 GROUP BY stateid, year, source
