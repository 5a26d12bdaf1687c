-- Per plant and year, each reported source's generation and its share of the plant's year.
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), mapped AS (
  SELECT plant_id, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal'
           ELSE 'Wood/Waste' END AS source,
         CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(generation AS DOUBLE) ELSE 0.0 END AS value
  FROM current
), totals AS (
  SELECT plant_id, year, source, sum(value) AS generation FROM mapped GROUP BY ALL
)
SELECT plant_id, year, source, generation,
       CASE WHEN sum(generation) OVER (PARTITION BY plant_id, year) <> 0
            THEN generation / sum(generation) OVER (PARTITION BY plant_id, year) END AS share
FROM totals
