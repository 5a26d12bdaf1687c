-- Generation totals at four levels per year: location and source, location, source, nation.
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT location, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(generation AS DOUBLE) ELSE 0.0 END AS value
  FROM current
)
SELECT 'location_source' AS level, location, year, source, sum(value) AS value FROM mapped GROUP BY location, year, source
UNION ALL
SELECT 'location', location, year, NULL, sum(value) FROM mapped GROUP BY location, year
UNION ALL
SELECT 'source', NULL, year, source, sum(value) FROM mapped GROUP BY year, source
UNION ALL
SELECT 'total', NULL, year, NULL, sum(value) FROM mapped GROUP BY year
