-- The current plant-fuel-month table: latest landing per key, generation as a number or null.
SELECT period, plant_id, fueltypeid, location, sectorid, CASE WHEN regexp_full_match(generation, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(generation AS DOUBLE) END AS generation, generation_units, fetched_at
FROM generation_records
QUALIFY row_number() OVER (PARTITION BY plant_id, fueltypeid, period ORDER BY fetched_at DESC) = 1
