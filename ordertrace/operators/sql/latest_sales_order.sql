-- Newest status and order number of each sales-order step that has facts.
SELECT customer_order_reference_nbr, file_name, program, flow_status_code, order_number FROM so_steps WHERE facts > 0
