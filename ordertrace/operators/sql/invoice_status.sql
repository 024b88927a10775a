-- Invoice step of each order or branch.
SELECT customer_order_reference_nbr, file_name, program, status, event_time, line_count FROM inv_steps
