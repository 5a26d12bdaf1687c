-- Measure texts that aren't numbers, per table and pattern (runs of digits shown as one 9).
WITH texts AS (
  SELECT 'generation_records' AS table_name, generation AS text, period FROM generation_records
  UNION ALL SELECT 'generator_snapshots', coalesce(net_summer_capacity_mw, net_summer_capacity), period FROM generator_snapshots
  UNION ALL SELECT 'consumption_records', value, period FROM consumption_records
  UNION ALL SELECT 'capacity_statements', Value, CAST(YYYYMM AS VARCHAR) FROM capacity_statements
)
SELECT table_name, regexp_replace(text, '[0-9]+', '9', 'g') AS pattern, count(*) AS records,
       min(period) AS first_period, max(period) AS last_period
FROM texts WHERE text IS NULL OR NOT regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') GROUP BY ALL
