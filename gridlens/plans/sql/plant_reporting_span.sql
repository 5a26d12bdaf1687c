-- First and last month each plant reported, with its number of months and fuel codes.
SELECT plant_id, min(period) AS first_period, max(period) AS last_period,
       count(DISTINCT period) AS months, count(DISTINCT fueltypeid) AS fuels
FROM generation_records GROUP BY plant_id
