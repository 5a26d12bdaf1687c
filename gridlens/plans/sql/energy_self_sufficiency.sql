-- Production against consumption per area, year and product; missing totals from their parts.
WITH figures AS (
  SELECT countryRegionId AS country_region_id, CAST(period AS INTEGER) AS year, productName AS product,
         sum(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END) FILTER (activityId = '1') AS production,
         sum(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END) FILTER (activityId = '2') AS consumption,
         bool_and(coalesce(value = '(s)', false)) FILTER (activityId = '1') AS small
  FROM consumption_records WHERE unit = 'QBTU' AND activityId IN ('1', '2') GROUP BY ALL
), parts AS (
  SELECT country_region_id, year, sum(coalesce(production, 0.0)) AS production FROM figures
  WHERE product IN ('Coal', 'Dry natural gas', 'Petroleum and other liquids', 'Nuclear', 'Renewables and other')
    AND (production IS NOT NULL OR small)
  GROUP BY ALL HAVING count(*) = 5
), filled AS (
  SELECT f.country_region_id, f.year, f.product, f.consumption,
         CASE WHEN f.product = 'Total energy' THEN coalesce(f.production, p.production) ELSE f.production END AS production
  FROM figures f LEFT JOIN parts p ON p.country_region_id = f.country_region_id AND p.year = f.year
)
SELECT country_region_id, year, product, production, consumption, consumption - production AS net_imports,
       CASE WHEN consumption <> 0 THEN production / consumption END AS self_sufficiency
FROM filled
