-- Monthly national coal, gas and oil consumption (trillion Btu) from the counted pages.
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
  SELECT period, msn, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(value AS DOUBLE) END AS value
  FROM records WHERE msn IN ('CLTCBUS', 'NNTCBUS', 'PMTCBUS') AND period >= '1973-01'
)
SELECT CAST(strptime(period, '%Y-%m') AS DATE) AS period,
       max(CASE WHEN msn = 'CLTCBUS' THEN value END) AS coal,
       max(CASE WHEN msn = 'NNTCBUS' THEN value END) AS gas,
       max(CASE WHEN msn = 'PMTCBUS' THEN value END) AS oil
FROM national GROUP BY period
