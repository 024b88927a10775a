-- Orders matching 'po-1' with their latest update and position, newest first.
SELECT customer_order_reference_nbr, file_name, last_update_date,
       CAST(row_number() OVER (ORDER BY last_update_date DESC NULLS FIRST, customer_order_reference_nbr ASC NULLS FIRST,
                               file_name ASC NULLS FIRST) AS BIGINT) AS position
FROM (SELECT customer_order_reference_nbr, file_name, max(last_update_date) AS last_update_date FROM fw
      WHERE upper(customer_order_reference_nbr) LIKE '%PO-1%' OR upper(file_name) LIKE '%PO-1%' GROUP BY ALL)
