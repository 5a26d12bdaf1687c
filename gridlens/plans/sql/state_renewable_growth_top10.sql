-- Per year, the ten states with the largest increase of wind plus solar generation over the year before.
WITH current AS (
  SELECT * FROM generation_records
  WHERE fueltypeid IN ('COW','NG','OOG','PEL','PC','NUC','WAT','WND','SUN','GEO','WDS','WAS','LFG','MSW','BIO','OTH')
  QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
), yearly AS (
  SELECT location AS state, CAST(substr(period, 1, 4) AS INTEGER) AS year,
         sum(CASE WHEN fueltypeid IN ('WND', 'SUN')
                   AND regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                  THEN CAST(generation AS DOUBLE) ELSE 0.0 END) AS generation
  FROM current GROUP BY ALL
), stepped AS (
  SELECT state, year, generation,
         lag(year) OVER (PARTITION BY state ORDER BY year) AS prev_year,
         lag(generation) OVER (PARTITION BY state ORDER BY year) AS previous
  FROM yearly
), ranked AS (
  SELECT year, state, generation, previous, generation - previous AS increase,
         row_number() OVER (PARTITION BY year ORDER BY generation - previous DESC, state) AS rank
  FROM stepped WHERE prev_year = year - 1
)
SELECT year, CAST(rank AS INTEGER) AS rank, state, generation, previous, increase
FROM ranked WHERE rank <= 10
