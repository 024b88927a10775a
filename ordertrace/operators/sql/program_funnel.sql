-- Orders per program reaching each branch step, and how many failed.
WITH br AS (
  SELECT j.customer_order_reference_nbr, j.file_name,
         coalesce(j.program, CASE WHEN len(p.programs) = 1 AND j.step_key <> 'gvi_filewheel_ssp' THEN p.programs[1] END) AS branch,
         j.step_key, j.status
  FROM journey j JOIN prog_list p USING (customer_order_reference_nbr, file_name)
), per AS (
  SELECT customer_order_reference_nbr, file_name, branch,
         max(CASE WHEN step_key = 'gvi_filewheel_normal' AND status <> 'Not Reached' THEN 1 ELSE 0 END) AS routed,
         max(CASE WHEN step_key = 'gvi_internal_inbound' AND status <> 'Not Reached' THEN 1 ELSE 0 END) AS validated,
         max(CASE WHEN step_key = 'gvi_internal_outbound' AND status <> 'Not Reached' THEN 1 ELSE 0 END) AS handed_off,
         max(CASE WHEN step_key = 'gom_order_status' AND status <> 'Not Reached' THEN 1 ELSE 0 END) AS sales_ordered,
         max(CASE WHEN step_key = 'gom_invoice_status' AND status <> 'Not Reached' THEN 1 ELSE 0 END) AS invoiced,
         max(CASE WHEN status = 'Error' THEN 1 ELSE 0 END) AS errored
  FROM br WHERE branch IS NOT NULL GROUP BY ALL
)
SELECT branch AS program, CAST(count(*) AS BIGINT) AS orders, CAST(sum(routed) AS BIGINT) AS routed,
       CAST(sum(validated) AS BIGINT) AS validated, CAST(sum(handed_off) AS BIGINT) AS handed_off,
       CAST(sum(sales_ordered) AS BIGINT) AS sales_ordered, CAST(sum(invoiced) AS BIGINT) AS invoiced,
       CAST(sum(errored) AS BIGINT) AS errored
FROM per GROUP BY ALL
