-- Fuel codes outside the source map, with current records, plants and numeric generation.
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid NOT IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
)
SELECT fueltypeid, count(*) AS records, count(DISTINCT plant_id) AS plants,
       coalesce(sum(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                         THEN CAST(generation AS DOUBLE) END), 0.0) AS generation
FROM current GROUP BY fueltypeid
