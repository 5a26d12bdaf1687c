-- The nine sources ranked by national share in the latest year (nulls last, ties by source).
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(generation AS DOUBLE) ELSE 0.0 END AS value
  FROM current
), totals AS (
  SELECT year, source, sum(value) AS value FROM mapped GROUP BY year, source
), sources(source) AS (
  VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal')
), grid AS (
  SELECT y.year, s.source,
         CASE WHEN t.source IS NOT NULL THEN t.value
              WHEN s.source NOT IN (SELECT source FROM totals) THEN 0.0 END AS value
  FROM (SELECT DISTINCT year FROM totals) y CROSS JOIN sources s
  LEFT JOIN totals t ON t.year = y.year AND t.source = s.source
), shares AS (
  SELECT year, source,
         CASE WHEN sum(value) OVER (PARTITION BY year) <> 0
              THEN value / sum(value) OVER (PARTITION BY year) END AS share
  FROM grid
)
SELECT year, source, share,
       CAST(row_number() OVER (ORDER BY share DESC NULLS LAST, source) AS INTEGER) AS rank
FROM shares WHERE year = (SELECT max(year) FROM shares)
