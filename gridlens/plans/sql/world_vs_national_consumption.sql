-- World and national coal, gas and oil consumption side by side (quadrillion Btu), 1980-2024.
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
), national AS (
  SELECT msn, CAST(substr(period, 1, 4) AS INTEGER) AS year, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS value
  FROM records WHERE msn IN ('CLTCBUS', 'NNTCBUS', 'PMTCBUS') AND period >= '1980-01'
), yearly AS (
  SELECT msn, year, sum(value) AS value, count(*) AS n FROM national GROUP BY msn, year
), annual AS (
  SELECT m.msn, CAST(y.year AS INTEGER) AS year, coalesce(t.value, 0.0) / 1000.0 AS quad_btu,
         CASE WHEN t.n IS NOT NULL THEN coalesce(t.value, 0.0) / 1000.0 END AS detail
  FROM (SELECT DISTINCT msn FROM yearly) m
  CROSS JOIN (SELECT unnest(range(min(year), max(year) + 1)) AS year FROM yearly) y
  LEFT JOIN yearly t ON t.msn = m.msn AND t.year = y.year
  WHERE y.year <= 2024
), world AS (
  SELECT CAST(period AS INTEGER) AS year,
         CASE productName WHEN 'Coal' THEN 'Coal' WHEN 'Dry natural gas' THEN 'Natural Gas'
           WHEN 'Petroleum and other liquids' THEN 'Oil' END AS fuel,
         CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS world
  FROM consumption_records
  WHERE activityId = '2' AND countryRegionId = 'WORL' AND unit = 'QBTU'
    AND productName IN ('Coal', 'Dry natural gas', 'Petroleum and other liquids')
    AND CAST(period AS INTEGER) BETWEEN 1980 AND 2024
), nat AS (
  SELECT year, CASE msn WHEN 'CLTCBUS' THEN 'Coal' WHEN 'NNTCBUS' THEN 'Natural Gas' ELSE 'Oil' END AS fuel,
         quad_btu AS national
  FROM annual
)
SELECT coalesce(w.year, n.year) AS year, coalesce(w.fuel, n.fuel) AS fuel, w.world, n.national
FROM world w FULL JOIN nat n ON w.year = n.year AND w.fuel = n.fuel
