-- Generation and shares per balancing authority (registry plants only; a null authority is its own group).
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT p.balancing_authority AS location, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(generation AS DOUBLE) ELSE 0.0 END AS value
  FROM current c JOIN plants p ON p.plant_id = c.plant_id
), totals AS (
  SELECT location, year, source, sum(value) AS value FROM mapped GROUP BY location, year, source
), sources(source) AS (
  VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal')
), present AS (
  SELECT DISTINCT location, source FROM totals
), grid AS (
  SELECT y.location, y.year, s.source,
         CASE WHEN t.source IS NOT NULL THEN t.value WHEN p.source IS NULL THEN 0.0 END AS value
  FROM (SELECT DISTINCT location, year FROM totals) y CROSS JOIN sources s
  LEFT JOIN totals t ON t.location IS NOT DISTINCT FROM y.location AND t.year = y.year AND t.source = s.source
  LEFT JOIN present p ON p.location IS NOT DISTINCT FROM y.location AND p.source = s.source
)
SELECT location AS balancing_authority, year, source, value,
       CASE WHEN sum(value) OVER (PARTITION BY location, year) <> 0
            THEN value / sum(value) OVER (PARTITION BY location, year) END AS share
FROM grid
