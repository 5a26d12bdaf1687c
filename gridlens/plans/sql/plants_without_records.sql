-- Registry plants absent from both generation and inventory records.
SELECT plant_id, plant_name, state, primary_kind, first_operating_year,
       false AS in_generation, false AS in_inventory
FROM plants
WHERE plant_id NOT IN (SELECT plant_id FROM generation_records WHERE plant_id IS NOT NULL)
  AND plant_id NOT IN (SELECT plant_id FROM generator_snapshots WHERE plant_id IS NOT NULL)
