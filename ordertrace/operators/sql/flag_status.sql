-- Worst flag rank per order and its status.
SELECT customer_order_reference_nbr, file_name, CAST(r AS BIGINT) AS flag_rank,
       CASE r WHEN 3 THEN 'Error' WHEN 2 THEN 'In Progress' WHEN 1 THEN 'Completed' ELSE 'Not Reached' END AS status
FROM (SELECT customer_order_reference_nbr, file_name,
             max(CASE WHEN left(process_flag, 1) IN ('E', 'e') THEN 3 WHEN process_flag IN ('X', 'x') THEN 2
                      WHEN process_flag IN ('P', 'p') THEN 1 ELSE 0 END) AS r
      FROM fw GROUP BY ALL)
