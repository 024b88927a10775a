-- Lines attached to the journey steps they explain.
SELECT customer_order_reference_nbr, file_name, step_seq, line_seq, step_index,
       stage || '-' || coalesce(line_number, 'unknown') || '-' || CAST(step_index AS VARCHAR) AS line_id
FROM step_line_rows
