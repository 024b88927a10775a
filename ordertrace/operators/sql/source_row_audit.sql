-- The first reason that keeps each row out of every journey, counted per table.
WITH usable_headers AS (
  SELECT header_id, order_number, CASE WHEN header_id NOT IN (SELECT header_id FROM linked) THEN 'no_order'
         WHEN header_id NOT IN (SELECT header_id FROM ol) THEN 'no_lines' ELSE 'usable' END AS verdict FROM oh
),
usable_invoices AS (
  SELECT customer_trx_id, CASE
         WHEN NOT EXISTS (SELECT 1 FROM usable_headers u WHERE u.verdict = 'usable' AND CAST(u.order_number AS VARCHAR) = ih.interface_header_attribute1) THEN 'no_sales_order'
         WHEN customer_trx_id NOT IN (SELECT customer_trx_id FROM il) THEN 'no_lines' ELSE 'usable' END AS verdict FROM ih
),
verdicts AS (
  SELECT 'filewheel' AS table_name, CASE WHEN customer_order_reference_nbr IS NULL OR file_name IS NULL THEN 'no_key' ELSE 'usable' END AS verdict FROM fw
  UNION ALL
  SELECT 'internal', CASE WHEN EXISTS (SELECT 1 FROM links WHERE links.ref = it.customer_order_reference_nbr AND links.line_id = it.gvi_fw_interface_line_id)
                          THEN 'usable' ELSE 'no_order' END FROM it
  UNION ALL SELECT 'order_headers', verdict FROM usable_headers
  UNION ALL
  SELECT 'order_lines', CASE WHEN u.header_id IS NULL THEN 'no_header' WHEN u.verdict <> 'usable' THEN 'header_set_aside' ELSE 'usable' END
  FROM ol LEFT JOIN usable_headers u USING (header_id)
  UNION ALL SELECT 'invoice_headers', verdict FROM usable_invoices
  UNION ALL
  SELECT 'invoice_lines', CASE WHEN u.customer_trx_id IS NULL THEN 'no_header' WHEN u.verdict <> 'usable' THEN 'header_set_aside' ELSE 'usable' END
  FROM il LEFT JOIN usable_invoices u USING (customer_trx_id)
)
SELECT table_name, verdict, count(*) AS rows FROM verdicts GROUP BY ALL
