-- Yearly generation of every operator, one column per source.
WITH counted AS (
  SELECT p.operator_name, r.plant_id, CAST(substr(period, 1, 4) AS INTEGER) AS year, CASE fueltypeid WHEN 'COW' THEN 'Coal' WHEN 'NG' THEN 'Gas' WHEN 'OOG' THEN 'Gas'
           WHEN 'PEL' THEN 'Oil' WHEN 'PC' THEN 'Oil' WHEN 'NUC' THEN 'Nuclear' WHEN 'WAT' THEN 'Hydro'
           WHEN 'WND' THEN 'Wind' WHEN 'SUN' THEN 'Solar' WHEN 'GEO' THEN 'Geothermal' ELSE 'Wood/Waste' END AS source,
         coalesce(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END, 0.0) AS value
  FROM (SELECT * FROM generation_records WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1) r JOIN plants p ON p.plant_id = r.plant_id WHERE p.operator_name IS NOT NULL
)
SELECT operator_name, year, count(DISTINCT plant_id) AS plants,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Coal') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Coal') END AS coal,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Hydro') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Hydro') END AS hydro,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Gas') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Gas') END AS gas,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Oil') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Oil') END AS oil,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Nuclear') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Nuclear') END AS nuclear,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Wind') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Wind') END AS wind,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Solar') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Solar') END AS solar,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Wood/Waste') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Wood/Waste') END AS wood_waste,
       CASE WHEN (SELECT count(*) FROM counted WHERE source = 'Geothermal') = 0 THEN 0.0
            ELSE sum(value) FILTER (source = 'Geothermal') END AS geothermal,
       sum(value) AS total
FROM counted GROUP BY operator_name, year
