-- Generation in TWh over installed GW x 8.76 per area, year and source.
WITH generation AS (
  SELECT country AS entity, year, 'Coal' AS source, coal_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Gas' AS source, gas_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Oil' AS source, oil_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Nuclear' AS source, nuclear_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Hydro' AS source, hydro_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Wind' AS source, wind_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Solar' AS source, solar_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Bioenergy' AS source, biofuel_electricity AS twh FROM country_energy
  UNION ALL
  SELECT country AS entity, year, 'Other renewables' AS source, other_renewable_exc_biofuel_electricity AS twh FROM country_energy
)
SELECT c.entity, c.date AS year, c.series AS source, g.twh, c.capacity_gw AS gw,
       CASE WHEN c.capacity_gw <> 0 THEN g.twh / (c.capacity_gw * 8.76) END AS factor
FROM capacity_series c JOIN generation g ON g.entity = c.entity AND g.year = c.date AND g.source = c.series
WHERE c.is_aggregate_series = false
