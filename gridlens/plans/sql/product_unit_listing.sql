-- Which products, activities and units arrived, with counts, areas, period span and missing values.
SELECT productId AS product_id, productName AS product_name, activityId AS activity_id, unit,
       count(*) AS records, count(DISTINCT countryRegionId) AS areas,
       min(period) AS first_period, max(period) AS last_period,
       count(*) FILTER (WHERE CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END IS NULL) AS missing
FROM consumption_records GROUP BY ALL
