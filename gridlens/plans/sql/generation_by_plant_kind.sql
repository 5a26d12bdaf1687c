-- Yearly generation by registered plant kind and fuel source, with the number of plants.
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT plant_id, CAST(substr(period, 1, 4) AS INTEGER) AS year, CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         coalesce(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END, 0.0) AS value
  FROM current
)
SELECT p.primary_kind, m.year, m.source, sum(m.value) AS value, count(DISTINCT m.plant_id) AS plants
FROM mapped m JOIN plants p ON p.plant_id = m.plant_id
GROUP BY p.primary_kind, m.year, m.source
