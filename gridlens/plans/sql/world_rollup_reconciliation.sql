-- The published World row against the sum of all areas, per year and source.
WITH areas AS (
  SELECT year, sum(coal_electricity) AS d0, sum(oil_electricity) AS d1, sum(gas_electricity) AS d2, sum(nuclear_electricity) AS d3, sum(hydro_electricity) AS d4, sum(wind_electricity) AS d5, sum(solar_electricity) AS d6, sum(biofuel_electricity) AS d7, sum(other_renewable_exc_biofuel_electricity) AS d8
  FROM country_energy WHERE iso_code IS NOT NULL GROUP BY year
), world AS (
  SELECT * FROM country_energy WHERE country = 'World'
), long AS (
  SELECT w.year, 'Coal' AS source, w.coal_electricity AS published, a.d0 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Oil' AS source, w.oil_electricity AS published, a.d1 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Gas' AS source, w.gas_electricity AS published, a.d2 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Nuclear' AS source, w.nuclear_electricity AS published, a.d3 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Hydro' AS source, w.hydro_electricity AS published, a.d4 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Wind' AS source, w.wind_electricity AS published, a.d5 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Solar' AS source, w.solar_electricity AS published, a.d6 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Bioenergy' AS source, w.biofuel_electricity AS published, a.d7 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
  UNION ALL
  SELECT w.year, 'Other Renewables' AS source, w.other_renewable_exc_biofuel_electricity AS published, a.d8 AS detail FROM world w LEFT JOIN areas a ON a.year = w.year
)
SELECT year, source, published, detail, published - detail AS diff,
       CASE WHEN published IS NULL THEN 'SKIPPED'
            WHEN detail IS NOT NULL AND abs(published - detail) < 0.0001 THEN 'SUCCESS' ELSE 'FAILURE' END AS status
FROM long
