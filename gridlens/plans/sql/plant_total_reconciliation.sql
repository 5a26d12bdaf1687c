-- Each plant's published all-fuel total per month against the sum of its other current records.
WITH current AS (
  SELECT plant_id, fueltypeid, period,
         CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(generation AS DOUBLE) END AS number
  FROM generation_records
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), per_month AS (
  SELECT plant_id, period,
         max(CASE WHEN fueltypeid = 'ALL' THEN number END) AS published,
         coalesce(sum(CASE WHEN fueltypeid <> 'ALL' THEN number END), 0.0) AS detail
  FROM current GROUP BY plant_id, period HAVING bool_or(fueltypeid = 'ALL')
)
SELECT plant_id, period, published, detail, published - detail AS diff,
       CASE WHEN published IS NULL THEN 'SKIPPED'
            WHEN abs(published - detail) < 0.0001 THEN 'SUCCESS' ELSE 'FAILURE' END AS status
FROM per_month
