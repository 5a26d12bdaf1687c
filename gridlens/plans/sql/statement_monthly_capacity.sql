-- Monthly capacity per source from the sector statement on a complete month axis, gaps filled.
WITH kept AS (
  SELECT trim(Description) AS description, CAST(YYYYMM AS VARCHAR) AS yyyymm, CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(Value AS DOUBLE) END AS value,
         regexp_replace(trim(Description), ' Electric Power Sector, Net Summer Capacity$', '') AS name
  FROM capacity_statements
  WHERE Value IS DISTINCT FROM 'Not Available' AND Description NOT ILIKE '%total%' AND YYYYMM % 100 BETWEEN 1 AND 12
), named AS (
  SELECT *, CASE name WHEN 'Coal' THEN 'Coal' WHEN 'Natural Gas' THEN 'Gas' WHEN 'Petroleum' THEN 'Oil' WHEN 'Conventional Hydroelectric Power' THEN 'Hydro' WHEN 'Nuclear' THEN 'Nuclear' WHEN 'Wind' THEN 'Wind' WHEN 'Solar' THEN 'Solar' WHEN 'Wood' THEN 'Wood/Waste' WHEN 'Waste' THEN 'Wood/Waste' WHEN 'Geothermal' THEN 'Geothermal' WHEN 'Hydroelectric Pumped Storage' THEN 'Pumped Storage' WHEN 'Battery Storage' THEN 'Battery' END AS own,
         CASE name WHEN 'Solar Thermal' THEN 'Solar' WHEN 'Other Biomass' THEN 'Wood/Waste' END AS parent
  FROM kept
), sourced AS (
  SELECT description, coalesce(own, parent) AS source, value,
         CAST(substr(yyyymm, 1, 4) AS INTEGER) * 12 + CAST(substr(yyyymm, 5, 2) AS INTEGER) - 1 AS month
  FROM named WHERE own IS NOT NULL OR parent IN (SELECT own FROM named)
), axis AS (
  SELECT unnest(generate_series(min(month), max(month))) AS month FROM sourced
), cells AS (
  SELECT d.description, d.source, a.month, sum(s.value) AS value
  FROM (SELECT DISTINCT description, source FROM sourced) d CROSS JOIN axis a
  LEFT JOIN sourced s ON s.description = d.description AND s.month = a.month
  GROUP BY ALL
), held AS (
  SELECT *, coalesce(last_value(value IGNORE NULLS) OVER (
              PARTITION BY description ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0.0) AS figure
  FROM cells
)
SELECT CAST(month // 12 * 100 + month % 12 + 1 AS INTEGER) AS yyyymm, source, sum(figure) AS gw,
       bool_or(value IS NULL) AS filled
FROM held GROUP BY month, source
