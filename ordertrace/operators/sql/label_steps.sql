-- Display label of every journey step.
SELECT customer_order_reference_nbr, file_name, step_seq,
       CASE status WHEN 'Completed' THEN 'completed' WHEN 'In Progress' THEN 'processing' WHEN 'Error' THEN 'error'
            ELSE 'pending' END AS label
FROM journey
