-- Every file but a reference's first beside the file before it, item by item.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gvi_interface_line_id ORDER BY last_update_date DESC NULLS LAST,
      customer_order_reference_nbr DESC NULLS LAST, file_name DESC NULLS LAST, program DESC NULLS LAST, line_number DESC NULLS LAST,
      process_flag DESC NULLS LAST, error_code DESC NULLS LAST, manufacturers_article_code DESC NULLS LAST,
      buyers_article_code DESC NULLS LAST, requested_quantity DESC NULLS LAST, consignee_code DESC NULLS LAST,
      consignee_reference DESC NULLS LAST, mark DESC NULLS LAST, ssp_invoice_type DESC NULLS LAST,
      interchange_sender DESC NULLS LAST, creation_date DESC NULLS LAST) AS nth FROM fw
  ) WHERE nth = 1 AND program = 'SSP' AND customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL
),
files AS (
  SELECT ref, file, lag(file) OVER (PARTITION BY ref ORDER BY created ASC NULLS FIRST, file) AS before FROM (
    SELECT customer_order_reference_nbr AS ref, file_name AS file, min(creation_date) AS created FROM latest GROUP BY ALL)
),
items AS (
  SELECT customer_order_reference_nbr AS ref, file_name AS file, coalesce(manufacturers_article_code, buyers_article_code) AS item,
         sum(coalesce(requested_quantity, 0)) AS quantity
  FROM latest GROUP BY ALL
),
listed AS (
  SELECT f.ref, f.file, f.before, i.item FROM files f JOIN items i ON i.ref = f.ref AND i.file IN (f.file, f.before)
  WHERE f.before IS NOT NULL GROUP BY ALL
)
SELECT l.ref AS customer_order_reference_nbr, l.file AS file_name, l.item, l.before AS previous_file,
       coalesce(was.quantity, 0) AS previous_quantity, coalesce(now.quantity, 0) AS quantity,
       CASE WHEN was.ref IS NULL THEN 'added' WHEN now.ref IS NULL THEN 'removed'
            WHEN abs(now.quantity - was.quantity) < 0.001 THEN 'same' ELSE 'changed' END AS change
FROM listed l
LEFT JOIN items now ON now.ref = l.ref AND now.file = l.file AND now.item IS NOT DISTINCT FROM l.item
LEFT JOIN items was ON was.ref = l.ref AND was.file = l.before AND was.item IS NOT DISTINCT FROM l.item
