-- Display metrics of every journey step.
SELECT customer_order_reference_nbr, file_name, step_seq,
       CASE WHEN program IS NOT NULL THEN step_key || '-' || program ELSE step_key END AS step_id,
       CAST(coalesce(line_count, 0) AS BIGINT) AS total_lines,
       CAST(CASE WHEN status = 'Not Reached' THEN 0 ELSE coalesce(line_count, 0) END AS BIGINT) AS processed_lines,
       CAST(CASE WHEN status = 'Error' THEN 1 ELSE 0 END AS BIGINT) AS error_count,
       CAST(0 AS BIGINT) AS warning_count, event_time AS start_time, event_time AS end_time,
       CASE WHEN source_db = 'GOM' THEN NULLIF(flow_status_code, '') END AS status_label,
       CASE WHEN step_key = 'gom_order_status' THEN NULLIF(order_number, '') END AS order_number_label,
       CASE WHEN step_key = 'gom_invoice_status' THEN NULLIF(invoice_number, '') END AS invoice_number_label
FROM journey
