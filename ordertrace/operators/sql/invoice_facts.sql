-- Distinct invoice facts per order.
SELECT * FROM inv_facts
