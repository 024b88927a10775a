-- Orders whose ref or file name contains 'po-1' (LIKE rules, any case).
SELECT DISTINCT customer_order_reference_nbr, file_name FROM fw
WHERE upper(customer_order_reference_nbr) LIKE '%' || upper('po-1') || '%'
   OR upper(file_name) LIKE '%' || upper('po-1') || '%'
