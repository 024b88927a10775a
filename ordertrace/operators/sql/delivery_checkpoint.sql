-- Delivery checkpoint of each order with a complete key.
SELECT customer_order_reference_nbr, file_name,
       CASE WHEN bool_or(is_ssp) THEN 'Completed' ELSE 'Not Reached' END AS status, max(ts) AS event_time
FROM (
  SELECT customer_order_reference_nbr, file_name, coalesce(program = 'SSP', false) AS is_ssp,
         CASE WHEN program = 'SSP' THEN coalesce(greatest(creation_date, last_update_date), creation_date, last_update_date) END AS ts
  FROM fw WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, false,
         coalesce(greatest(creation_date, last_update_date), creation_date, last_update_date)
  FROM corr WHERE direction = 'OUTBOUND'
) GROUP BY ALL
