-- Linked closed sales orders with no invoice referencing their number.
SELECT customer_order_reference_nbr, file_name, header_id, order_number, creation_date FROM linked
WHERE upper(flow_status_code) = 'CLOSED'
  AND CAST(order_number AS VARCHAR) NOT IN (SELECT interface_header_attribute1 FROM ih WHERE interface_header_attribute1 IS NOT NULL)
