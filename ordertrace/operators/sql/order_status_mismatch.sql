-- Orders whose list status differs from their overall journey status.
WITH listed AS (
  SELECT customer_order_reference_nbr, file_name,
         max(CASE WHEN left(process_flag, 1) IN ('E', 'e') THEN 3 WHEN process_flag IN ('X', 'x') THEN 2
                  WHEN process_flag IN ('P', 'p') THEN 1 ELSE 0 END) AS r
  FROM fw GROUP BY ALL
), overall AS (
  SELECT customer_order_reference_nbr, file_name,
         max(CASE status WHEN 'Error' THEN 3 WHEN 'In Progress' THEN 2 WHEN 'Completed' THEN 1 ELSE 0 END) AS r
  FROM journey GROUP BY ALL
)
SELECT l.customer_order_reference_nbr, l.file_name,
       CASE l.r WHEN 3 THEN 'Error' WHEN 2 THEN 'In Progress' WHEN 1 THEN 'Completed' ELSE 'Not Reached' END AS list_status,
       CASE o.r WHEN 3 THEN 'error' WHEN 2 THEN 'processing' WHEN 1 THEN 'completed' ELSE 'pending' END AS overall_status
FROM listed l JOIN overall o USING (customer_order_reference_nbr, file_name)
WHERE l.r <> o.r
