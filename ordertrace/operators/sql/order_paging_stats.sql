-- Paging record for limit 50, offset 0 over all orders.
SELECT CAST(50 AS BIGINT) AS "limit", CAST(0 AS BIGINT) AS "offset",
       CAST(greatest(0, least(50, total - 0)) AS BIGINT) AS returned, total, CAST(1 AS BIGINT) AS page,
       CAST(greatest(1, ceil(total / 50.0)) AS BIGINT) AS total_pages
FROM (SELECT CAST(count(*) AS BIGINT) AS total FROM (SELECT DISTINCT customer_order_reference_nbr, file_name FROM fw))
