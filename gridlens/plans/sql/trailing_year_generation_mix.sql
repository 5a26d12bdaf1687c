-- Generation and shares per location over the twelve months that end with each month.
WITH monthly AS (
  SELECT location, (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - 1 AS month, CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal' ELSE 'Wood/Waste' END AS source, sum(coalesce(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END, 0.0)) AS value
  FROM (SELECT * FROM generation_records WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1) GROUP BY ALL
), axis AS (
  SELECT location, unnest(generate_series(min(month) + 11, max(month))) AS month FROM monthly GROUP BY location
), sums AS (
  SELECT a.location, a.month, s.source, coalesce(sum(m.value), 0.0) AS value
  FROM axis a CROSS JOIN (VALUES ('Coal'), ('Hydro'), ('Gas'), ('Oil'), ('Nuclear'), ('Wind'), ('Solar'), ('Wood/Waste'), ('Geothermal')) s(source)
  LEFT JOIN monthly m ON m.location = a.location AND m.source = s.source AND m.month BETWEEN a.month - 11 AND a.month
  GROUP BY ALL
)
SELECT location, printf('%04d-%02d', month // 12, month % 12 + 1) AS period, source, value,
       CASE WHEN sum(value) OVER w <> 0 THEN value / sum(value) OVER w END AS share
FROM sums WINDOW w AS (PARTITION BY location, month)
