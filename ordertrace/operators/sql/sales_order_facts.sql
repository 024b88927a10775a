-- Distinct sales-order facts per order.
SELECT * FROM facts
