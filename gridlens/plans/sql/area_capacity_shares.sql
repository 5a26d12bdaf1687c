-- Published capacity shares per year since 2000 for every entity.
WITH rows AS (
  SELECT entity, date AS year, series AS source, capacity_share_pct / 100.0 AS value
  FROM capacity_series WHERE is_aggregate_series = false
), kept AS (
  SELECT * FROM rows WHERE source IN ('Coal','Gas','Oil','Nuclear','Hydro','Wind','Solar','Bioenergy','Other fossil','Other renewables')
), grid AS (
  SELECT d.entity, d.year, s.source, k.value
  FROM (SELECT DISTINCT entity, year FROM rows WHERE year >= 2000) d
  JOIN (SELECT DISTINCT entity, source FROM kept) s ON s.entity = d.entity
  LEFT JOIN kept k ON k.entity = d.entity AND k.year = d.year AND k.source = s.source
)
SELECT entity, year, source, value AS share FROM grid
