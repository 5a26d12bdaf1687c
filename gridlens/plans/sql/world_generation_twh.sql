-- World generation in TWh per year since 1985 for each source above 0 in some year.
WITH long AS (
  SELECT year, 'Coal' AS source, coalesce(coal_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Oil' AS source, coalesce(oil_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Gas' AS source, coalesce(gas_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Nuclear' AS source, coalesce(nuclear_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Hydro' AS source, coalesce(hydro_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Wind' AS source, coalesce(wind_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Solar' AS source, coalesce(solar_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Bioenergy' AS source, coalesce(biofuel_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
  UNION ALL
  SELECT year, 'Other Renewables' AS source, coalesce(other_renewable_exc_biofuel_electricity, 0.0) AS twh FROM country_energy WHERE country = 'World' AND year >= 1985
)
SELECT year, source, twh FROM long
WHERE source IN (SELECT source FROM long GROUP BY source HAVING max(twh) > 0)
