-- Steps with rows of each line number, and the smallest code of the first step in error.
WITH line_rows AS (
  SELECT customer_order_reference_nbr, file_name, line_number, last_update_date, process_flag, error_code,
         CASE step_key WHEN 'gvi_filewheel_ssp' THEN 0 WHEN 'gvi_filewheel_normal' THEN 1
                       WHEN 'gvi_internal_inbound' THEN 2 ELSE 3 END AS rank FROM stage_rows
  UNION ALL
  SELECT l.customer_order_reference_nbr, l.file_name, ol.line_number, ol.last_update_date,
         CASE WHEN upper(ol.flow_status_code) LIKE '%CANCEL%' OR upper(ol.flow_status_code) LIKE '%ERROR%' THEN 'E' END, NULL, 4
  FROM linked l JOIN ol ON ol.header_id = l.header_id
),
per_line AS (
  SELECT customer_order_reference_nbr, file_name, line_number, max(rank) AS last_rank, count(DISTINCT rank) AS seen,
         min(rank) FILTER (upper(process_flag) LIKE 'E%') AS error_rank, max(last_update_date) AS last_update
  FROM line_rows WHERE line_number IS NOT NULL GROUP BY ALL
),
names AS (SELECT ['gvi_filewheel_ssp', 'gvi_filewheel_normal', 'gvi_internal_inbound', 'gvi_internal_outbound', 'gom_order_status'] AS n)
SELECT p.customer_order_reference_nbr, p.file_name, p.line_number, n[last_rank + 1] AS last_step,
       last_rank + 1 - seen AS skipped_steps, n[error_rank + 1] AS error_step,
       (SELECT min(r.error_code) FROM line_rows r WHERE r.customer_order_reference_nbr = p.customer_order_reference_nbr
          AND r.file_name = p.file_name AND r.line_number = p.line_number AND r.rank = p.error_rank
          AND upper(r.process_flag) LIKE 'E%') AS error_code,
       last_update
FROM per_line p CROSS JOIN names
