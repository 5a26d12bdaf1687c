-- Stacked-area bands of the statement's year-end capacity shares.
WITH rows AS (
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
), shares AS (
  SELECT year, source,
         CASE WHEN sum(value) OVER (PARTITION BY year) <> 0
              THEN value / sum(value) OVER (PARTITION BY year) END AS share
  FROM figures WHERE year >= 2000
), ordered AS (
  SELECT *, list_position(['Coal','Hydro','Gas','Oil','Nuclear','Wind','Solar','Wood/Waste','Geothermal','Pumped Storage','Battery'], source) AS ord FROM shares
)
SELECT year, source, share,
       coalesce(sum(coalesce(share, 0.0)) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower,
       coalesce(sum(coalesce(share, 0.0)) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + coalesce(share, 0.0) AS upper
FROM ordered
