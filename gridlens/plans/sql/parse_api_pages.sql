-- Records of the counted total-energy pages (latest successful response per request).
WITH counted AS (
  SELECT * FROM api_responses WHERE route = 'total-energy/data' AND http_status = 200
  QUALIFY row_number() OVER (PARTITION BY request_params ORDER BY fetched_at DESC, response_id DESC) = 1
), arrays AS (
  SELECT response_id, CAST(json_extract(body, '$.response.data') AS JSON[]) AS data FROM counted
), elements AS (
  SELECT response_id, unnest(range(len(data))) AS position, unnest(data) AS rec FROM arrays
), records AS (
  SELECT response_id, CAST(position AS INTEGER) AS position,
         json_extract_string(rec, '$.period') AS period, json_extract_string(rec, '$.msn') AS msn,
         json_extract_string(rec, '$.seriesDescription') AS series_description,
         json_extract_string(rec, '$.value') AS value, json_extract_string(rec, '$.unit') AS unit
  FROM elements
)
SELECT * FROM records
