-- The first ten statement rows in time order.
SELECT MSN, YYYYMM, Value, Column_Order, Description, Unit
FROM capacity_statements ORDER BY YYYYMM, Column_Order, MSN LIMIT 10
