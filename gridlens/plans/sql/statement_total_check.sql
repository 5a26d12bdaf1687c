-- Each month's published total capacity against the sum of the other rows' numeric values.
WITH rows AS (
  SELECT YYYYMM, starts_with(Description, 'Total') AS is_total,
         CASE WHEN regexp_full_match(Value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(Value AS DOUBLE) END AS value
  FROM capacity_statements
), per_month AS (
  SELECT YYYYMM AS yyyymm, max(CASE WHEN is_total THEN value END) AS published,
         coalesce(sum(CASE WHEN NOT is_total THEN value END), 0.0) AS detail
  FROM rows GROUP BY YYYYMM HAVING bool_or(is_total)
)
SELECT yyyymm, published, detail, published - detail AS diff,
       CASE WHEN published IS NULL THEN 'SKIPPED'
            WHEN abs(published - detail) < 0.0001 THEN 'SUCCESS' ELSE 'FAILURE' END AS status
FROM per_month
