-- Per target, the first facet of the latest catalog whose name contains it, ignoring case.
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
  VALUES ('Coal'), ('Natural gas'), ('Petroleum and other liquids')
), resolved AS (
  SELECT t.target, c.id, c.name, c.position
  FROM targets t JOIN catalog c ON contains(lower(c.name), lower(t.target))
  QUALIFY row_number() OVER (PARTITION BY t.target ORDER BY c.position) = 1
)
SELECT target, id, name, position FROM resolved
