-- Steps of each split order grouped by branch, in step order.
SELECT j.customer_order_reference_nbr, j.file_name, j.program, b.branch_index,
       list(j.step_seq ORDER BY j.step_seq) AS step_seqs, list(j.step_key ORDER BY j.step_seq) AS step_keys,
       list(j.status ORDER BY j.step_seq) AS statuses
FROM journey j JOIN branches b USING (customer_order_reference_nbr, file_name, program)
GROUP BY ALL
