-- Filewheel rows tagged intake (SSP) or routed; NULL programs dropped.
SELECT customer_order_reference_nbr, file_name, gvi_interface_line_id, program, process_flag, error_code,
       creation_date, last_update_date,
       CASE WHEN program = 'SSP' THEN 'gvi_filewheel_ssp' ELSE 'gvi_filewheel_normal' END AS step_key
FROM fw WHERE program IS NOT NULL
