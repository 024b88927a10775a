-- Sender ids the directory cannot name.
SELECT interchange_sender, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT {'r': customer_order_reference_nbr, 'f': file_name}) AS BIGINT) AS orders
FROM fw WHERE interchange_sender IS NULL OR interchange_sender NOT IN (SELECT interchange_sender FROM sd WHERE interchange_sender IS NOT NULL)
GROUP BY ALL
