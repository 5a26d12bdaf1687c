-- First year each country generated from each of nine sources.
SELECT country, 'Coal' AS source, CAST(min(CASE WHEN coal_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Oil' AS source, CAST(min(CASE WHEN oil_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Gas' AS source, CAST(min(CASE WHEN gas_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Nuclear' AS source, CAST(min(CASE WHEN nuclear_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Hydro' AS source, CAST(min(CASE WHEN hydro_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Wind' AS source, CAST(min(CASE WHEN wind_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Solar' AS source, CAST(min(CASE WHEN solar_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Bioenergy' AS source, CAST(min(CASE WHEN biofuel_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
UNION ALL
SELECT country, 'Other Renewables' AS source, CAST(min(CASE WHEN other_renewable_exc_biofuel_electricity > 0 THEN year END) AS INTEGER) AS first_year FROM country_energy GROUP BY country
