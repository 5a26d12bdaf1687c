-- Figures landed at two or more distinct times: first and last landing and their text.
WITH landings AS (
  SELECT DISTINCT plant_id, fueltypeid, period, fetched_at, generation FROM generation_records
), ranked AS (
  SELECT *, count(*) OVER w AS landings,
         row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at) AS first_rank,
         row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) AS last_rank
  FROM landings WINDOW w AS (PARTITION BY plant_id, fueltypeid, period)
)
SELECT f.plant_id, f.fueltypeid, f.period, f.landings,
       f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       f.generation AS first_generation, l.generation AS last_generation
FROM ranked f JOIN ranked l
  ON f.plant_id = l.plant_id AND f.fueltypeid = l.fueltypeid AND f.period = l.period
WHERE f.first_rank = 1 AND l.last_rank = 1 AND f.landings >= 2
