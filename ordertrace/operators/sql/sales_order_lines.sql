-- Distinct sales-order lines reached by each order.
SELECT * FROM sales_lines
