-- Monthly coverage of the generator inventory, every month from the first to the last, gaps as zeros.
WITH current AS (
  SELECT * FROM generator_snapshots
  QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY fetched_at DESC) = 1
), cur AS (
  SELECT period, count(*) AS records, count(DISTINCT (plant_id, generator_id)) AS generators,
         count(DISTINCT plant_id) AS plants
  FROM current GROUP BY period
), raw AS (
  SELECT period, count(*) AS landings FROM generator_snapshots GROUP BY period
), months AS (
  SELECT strftime(m, '%Y-%m') AS period
  FROM (SELECT unnest(generate_series(CAST(strptime(min(period) || '-01', '%Y-%m-%d') AS DATE),
                                      CAST(strptime(max(period) || '-01', '%Y-%m-%d') AS DATE),
                                      INTERVAL 1 MONTH)) AS m
        FROM generator_snapshots)
)
SELECT m.period, coalesce(c.records, 0) AS records, coalesce(c.generators, 0) AS generators,
       coalesce(c.plants, 0) AS plants, coalesce(r.landings, 0) AS landings
FROM months m LEFT JOIN cur c ON c.period = m.period LEFT JOIN raw r ON r.period = m.period
