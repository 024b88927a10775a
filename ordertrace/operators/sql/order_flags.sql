-- Sorted, comma-joined non-NULL flags per order.
SELECT customer_order_reference_nbr, file_name, string_agg(process_flag, ',' ORDER BY process_flag) AS process_flags
FROM fw GROUP BY ALL
