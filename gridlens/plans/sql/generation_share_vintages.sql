-- National generation shares as known at the end of each year of landing.
WITH vintages AS (
  SELECT unnest(generate_series(min(year(fetched_at)), max(year(fetched_at)))) AS vintage FROM generation_records
), totals AS (
  SELECT vintage, CAST(substr(period, 1, 4) AS INTEGER) AS year, CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal' ELSE 'Wood/Waste' END AS source,
         sum(coalesce(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END, 0.0)) AS value
  FROM (SELECT * FROM vintages JOIN generation_records ON year(fetched_at) <= vintage
        WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
        QUALIFY row_number() OVER (PARTITION BY vintage, plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1)
  GROUP BY ALL
), grid AS (
  SELECT y.vintage, y.year, s.source,
         CASE WHEN t.source IS NOT NULL THEN t.value
              WHEN (y.vintage, s.source) NOT IN (SELECT (vintage, source) FROM totals) THEN 0.0 END AS value
  FROM (SELECT DISTINCT vintage, year FROM totals) y CROSS JOIN (VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal')) s(source)
  LEFT JOIN totals t ON t.vintage = y.vintage AND t.year = y.year AND t.source = s.source
)
SELECT CAST(vintage AS INTEGER) AS vintage, year, source, value,
       CASE WHEN sum(value) OVER w <> 0 THEN value / sum(value) OVER w END AS share
FROM grid WINDOW w AS (PARTITION BY vintage, year)
