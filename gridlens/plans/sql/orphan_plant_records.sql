-- Records whose plant is missing from the registry, per table and plant.
SELECT 'generation_records' AS table_name, plant_id, count(*) AS records,
       min(period) AS first_period, max(period) AS last_period
FROM generation_records WHERE plant_id NOT IN (SELECT plant_id FROM plants) GROUP BY plant_id
UNION ALL
SELECT 'generator_snapshots', plant_id, count(*), min(period), max(period)
FROM generator_snapshots WHERE plant_id NOT IN (SELECT plant_id FROM plants) GROUP BY plant_id
