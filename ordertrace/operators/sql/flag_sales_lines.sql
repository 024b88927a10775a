-- Sales-order lines with an interface-style flag.
SELECT *, CASE WHEN flow_status_code IS NULL THEN NULL WHEN upper(flow_status_code) = 'CLOSED' THEN 'P'
               WHEN upper(flow_status_code) LIKE '%CANCEL%' OR upper(flow_status_code) LIKE '%ERROR%' THEN 'E'
               ELSE 'X' END AS process_flag
FROM sales_lines
