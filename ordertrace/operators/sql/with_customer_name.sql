-- Largest sender id per order and its directory name.
SELECT s.interchange_sender, s.customer_order_reference_nbr, s.file_name, sd.customer_name
FROM (SELECT customer_order_reference_nbr, file_name, max(interchange_sender) AS interchange_sender FROM fw GROUP BY ALL) s
LEFT JOIN sd USING (interchange_sender)
