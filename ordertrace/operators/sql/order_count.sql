-- Distinct order keys, NULL parts included.
SELECT CAST(count(*) AS BIGINT) AS order_count FROM (SELECT DISTINCT customer_order_reference_nbr, file_name FROM fw)
