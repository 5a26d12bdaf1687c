-- Annual totals of every national monthly series on one complete year axis, gaps as 0.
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
), yearly AS (
  SELECT msn, CAST(substr(period, 1, 4) AS INTEGER) AS year, sum(CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END) AS value
  FROM records GROUP BY msn, year
)
SELECT m.msn, CAST(y.year AS INTEGER) AS year, coalesce(t.value, 0.0) AS tbtu
FROM (SELECT DISTINCT msn FROM yearly) m
CROSS JOIN (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM yearly) y
LEFT JOIN yearly t ON t.msn = m.msn AND t.year = y.year
