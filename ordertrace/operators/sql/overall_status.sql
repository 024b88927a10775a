-- One overall status per order from all its steps.
SELECT customer_order_reference_nbr, file_name,
       CASE max(CASE status WHEN 'Error' THEN 3 WHEN 'In Progress' THEN 2 WHEN 'Completed' THEN 1 ELSE 0 END)
            WHEN 3 THEN 'error' WHEN 2 THEN 'processing' WHEN 1 THEN 'completed' ELSE 'pending' END AS overall_status
FROM journey GROUP BY ALL
