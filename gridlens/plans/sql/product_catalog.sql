-- Product facets of every successful catalog response, in array order.
WITH arrays AS (
  SELECT response_id, fetched_at, CAST(json_extract(body, '$.response.facets') AS JSON[]) AS facets
  FROM api_responses WHERE route = 'international/facet/productId' AND http_status = 200
), elements AS (
  SELECT response_id, fetched_at, unnest(range(len(facets))) AS position, unnest(facets) AS f FROM arrays
)
SELECT response_id, fetched_at, CAST(position AS INTEGER) AS position,
       json_extract_string(f, '$.id') AS id, json_extract_string(f, '$.name') AS name
FROM elements
