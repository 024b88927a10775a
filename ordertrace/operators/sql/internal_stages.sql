-- Correlated internal rows tagged inbound or outbound.
SELECT customer_order_reference_nbr, file_name, gvi_internal_line_id, program, direction, process_flag, error_code,
       subs_order_number_from, creation_date, last_update_date,
       CASE WHEN direction IS NULL THEN 'gvi_internal_inbound' ELSE 'gvi_internal_outbound' END AS step_key
FROM corr WHERE direction IS NULL OR direction = 'OUTBOUND'
