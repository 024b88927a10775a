-- Attached lines rendered for display.
SELECT customer_order_reference_nbr, file_name, step_seq, line_seq,
       stage || '-' || coalesce(line_number, 'unknown') || '-' || CAST(step_index AS VARCHAR) AS line_id,
       line_number, coalesce(item_code, 'Unknown item') AS item_name, coalesce(item_code, '-') AS item_code,
       CASE WHEN requested_quantity IS NULL OR requested_quantity = 0 THEN 0.0 ELSE requested_quantity END AS quantity,
       CASE WHEN left(upper(process_flag), 1) = 'E' THEN 'error' WHEN upper(process_flag) = 'P' THEN 'completed'
            WHEN upper(process_flag) = 'X' THEN 'processing' ELSE 'pending' END AS status,
       CASE WHEN error_code IS NOT NULL THEN 'Error code: ' || error_code END AS error_message,
       coalesce(strftime(last_update_date, '%Y-%m-%dT%H:%M:%S.%gZ'), '-') AS last_updated
FROM step_line_rows
