-- Per month: records, those landing more than 120 days after the month closed, largest delay in days.
WITH delays AS (
  SELECT period,
         epoch_us(fetched_at) - epoch_us(CAST(CAST(strptime(period || '-01', '%Y-%m-%d') AS DATE) + INTERVAL 1 MONTH AS TIMESTAMP)) AS delay
  FROM generation_records
)
SELECT period, count(*) AS records,
       count(*) FILTER (WHERE delay > 120 * 86400000000) AS late_records,
       (count(*) FILTER (WHERE delay > 120 * 86400000000)) / count(*) AS late_share,
       CAST(max(floor(delay / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM delays GROUP BY period
