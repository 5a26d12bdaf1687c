-- Months in which a plant's inventory and generation records contradict each other, as runs.
WITH span AS (
  SELECT greatest(a.low, b.low) AS low, least(a.high, b.high) AS high
  FROM (SELECT min(period) AS low, max(period) AS high FROM generation_records) a,
       (SELECT min(period) AS low, max(period) AS high FROM generator_snapshots) b
), reported AS (
  SELECT plant_id, period, sum(CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END) FILTER (fueltypeid <> 'ALL') AS mwh
  FROM (SELECT * FROM generation_records
        QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1)
  GROUP BY plant_id, period
), fleet AS (
  SELECT plant_id, period, bool_or(status = 'OP') AS runs, bool_or(status IN ('OP', 'SB')) AS could_run
  FROM (SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1) GROUP BY plant_id, period
), months AS (
  SELECT plant_id, period, 'silent' AS kind, NULL AS mwh FROM fleet f
  WHERE runs AND NOT EXISTS (SELECT 1 FROM reported r WHERE r.plant_id = f.plant_id AND r.period = f.period)
  UNION ALL
  SELECT plant_id, period, 'unexpected', mwh FROM reported r
  WHERE mwh > 0 AND NOT EXISTS (
    SELECT 1 FROM fleet f WHERE could_run AND r.plant_id = f.plant_id AND r.period = f.period)
), runs AS (
  SELECT *, (CAST(substr(period, 1, 4) AS INTEGER) * 12 + CAST(substr(period, 6, 2) AS INTEGER)) - row_number() OVER (PARTITION BY plant_id, kind ORDER BY period) AS run
  FROM months WHERE period BETWEEN (SELECT low FROM span) AND (SELECT high FROM span)
)
SELECT plant_id, kind, min(period) AS first_period, max(period) AS last_period, count(*) AS months, sum(mwh) AS mwh
FROM runs GROUP BY plant_id, kind, run
