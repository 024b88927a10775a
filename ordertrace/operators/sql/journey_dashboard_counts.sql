-- Orders and lines per step, program and status.
SELECT step_key, program, status, CAST(count(DISTINCT (customer_order_reference_nbr, file_name)) AS BIGINT) AS orders,
       CAST(coalesce(sum(coalesce(line_count, 0)), 0) AS BIGINT) AS lines
FROM journey GROUP BY ALL
