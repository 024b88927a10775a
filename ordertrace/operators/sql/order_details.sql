-- Orders with a complete key; line_count counts all their rows.
SELECT s.customer_order_reference_nbr, s.file_name, s.creation_date, s.last_update_date, s.line_count,
       s.consignee_code, s.consignee_reference, s.mark, s.ssp_invoice_type, sd.customer_name
FROM (
  SELECT customer_order_reference_nbr, file_name, min(creation_date) AS creation_date,
         max(last_update_date) AS last_update_date, CAST(count(*) AS BIGINT) AS line_count,
         max(consignee_code) AS consignee_code,
         max(consignee_reference) FILTER (WHERE program = 'SSP') AS consignee_reference,
         max(mark) AS mark, max(ssp_invoice_type) AS ssp_invoice_type, max(interchange_sender) AS snd
  FROM fw WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL GROUP BY ALL
) s LEFT JOIN sd ON sd.interchange_sender = s.snd
