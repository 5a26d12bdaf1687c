-- Stacked-area bands of the published World capacity shares.
WITH rows AS (
  SELECT entity, date AS year, series AS source, capacity_share_pct / 100.0 AS value
  FROM capacity_series WHERE is_aggregate_series = false AND entity = 'World'
), kept AS (
  SELECT * FROM rows WHERE source IN ('Coal','Gas','Oil','Nuclear','Hydro','Wind','Solar','Bioenergy','Other fossil','Other renewables')
), grid AS (
  SELECT d.entity, d.year, s.source, k.value
  FROM (SELECT DISTINCT entity, year FROM rows WHERE year >= 2000) d
  JOIN (SELECT DISTINCT entity, source FROM kept) s ON s.entity = d.entity
  LEFT JOIN kept k ON k.entity = d.entity AND k.year = d.year AND k.source = s.source
), ordered AS (
  SELECT year, source, value AS share,
         list_position(['Coal','Gas','Oil','Nuclear','Hydro','Wind','Solar','Bioenergy','Other fossil','Other renewables'], source) AS ord
  FROM grid
)
SELECT year, source, share,
       coalesce(sum(coalesce(share, 0.0)) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower,
       coalesce(sum(coalesce(share, 0.0)) OVER (PARTITION BY year ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) + coalesce(share, 0.0) AS upper
FROM ordered
