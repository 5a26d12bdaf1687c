-- Generation shares of nine sources per year since 1985 for every country and aggregate.
WITH rows AS (
  SELECT country, year, iso_code,
         coalesce(coal_electricity, 0.0) AS v0,
         coalesce(oil_electricity, 0.0) AS v1,
         coalesce(gas_electricity, 0.0) AS v2,
         coalesce(nuclear_electricity, 0.0) AS v3,
         coalesce(hydro_electricity, 0.0) AS v4,
         coalesce(wind_electricity, 0.0) AS v5,
         coalesce(solar_electricity, 0.0) AS v6,
         coalesce(biofuel_electricity, 0.0) AS v7,
         coalesce(other_renewable_exc_biofuel_electricity, 0.0) AS v8
  FROM country_energy WHERE year >= 1985 AND (coal_electricity IS NOT NULL OR oil_electricity IS NOT NULL OR gas_electricity IS NOT NULL OR nuclear_electricity IS NOT NULL OR hydro_electricity IS NOT NULL OR wind_electricity IS NOT NULL OR solar_electricity IS NOT NULL OR biofuel_electricity IS NOT NULL OR other_renewable_exc_biofuel_electricity IS NOT NULL)
), t AS (SELECT *, v0 + v1 + v2 + v3 + v4 + v5 + v6 + v7 + v8 AS total FROM rows), shares AS (
  SELECT country, year, iso_code, 'Coal' AS source, CASE WHEN total <> 0 THEN v0 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Oil' AS source, CASE WHEN total <> 0 THEN v1 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Gas' AS source, CASE WHEN total <> 0 THEN v2 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Nuclear' AS source, CASE WHEN total <> 0 THEN v3 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Hydro' AS source, CASE WHEN total <> 0 THEN v4 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Wind' AS source, CASE WHEN total <> 0 THEN v5 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Solar' AS source, CASE WHEN total <> 0 THEN v6 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Bioenergy' AS source, CASE WHEN total <> 0 THEN v7 / total END AS share FROM t
  UNION ALL
  SELECT country, year, iso_code, 'Other Renewables' AS source, CASE WHEN total <> 0 THEN v8 / total END AS share FROM t
)
SELECT country, year, source, share FROM shares
