-- Per area and year, each fuel family's consumption over the area's total energy consumption.
WITH latest AS (
  SELECT * FROM api_responses WHERE route = 'international/facet/productId' AND http_status = 200
  ORDER BY fetched_at DESC, response_id DESC LIMIT 1
), arrays AS (
  SELECT CAST(json_extract(body, '$.response.facets') AS JSON[]) AS facets FROM latest
), elements AS (
  SELECT unnest(range(len(facets))) AS position, unnest(facets) AS f FROM arrays
), catalog AS (
  SELECT CAST(position AS INTEGER) AS position, json_extract_string(f, '$.id') AS id,
         json_extract_string(f, '$.name') AS name
  FROM elements
), targets(target) AS (
  VALUES ('Coal'), ('Natural gas'), ('Petroleum and other liquids'), ('Total energy')
), resolved AS (
  SELECT t.target, c.id, c.name, c.position
  FROM targets t JOIN catalog c ON contains(lower(c.name), lower(t.target))
  QUALIFY row_number() OVER (PARTITION BY t.target ORDER BY c.position) = 1
), fam AS (
  SELECT countryRegionId AS country_region_id, CAST(period AS INTEGER) AS year,
         CASE WHEN contains(lower(productName), 'coal') THEN 'Coal'
              WHEN contains(lower(productName), 'gas') THEN 'Gas'
              WHEN contains(lower(productName), 'petroleum') OR contains(lower(productName), 'oil') THEN 'Oil'
              ELSE 'Other' END AS family,
         sum(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END) AS quad_btu
  FROM consumption_records
  WHERE activityId = '2' AND unit = 'QBTU'
    AND productId IN (SELECT id FROM resolved WHERE target <> 'Total energy')
  GROUP BY ALL
), tot AS (
  SELECT countryRegionId AS country_region_id, CAST(period AS INTEGER) AS year,
         sum(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END) AS total_quad_btu
  FROM consumption_records
  WHERE activityId = '2' AND unit = 'QBTU'
    AND productId IN (SELECT id FROM resolved WHERE target = 'Total energy')
  GROUP BY ALL
)
SELECT f.country_region_id, f.year, f.family, f.quad_btu, t.total_quad_btu,
       CASE WHEN t.total_quad_btu <> 0 THEN f.quad_btu / t.total_quad_btu END AS share
FROM fam f LEFT JOIN tot t ON t.country_region_id = f.country_region_id AND t.year = f.year
