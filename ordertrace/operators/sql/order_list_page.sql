-- First page (limit 50, offset 0) of the order list, newest update first.
WITH s AS (
  SELECT s.customer_order_reference_nbr, s.file_name, s.creation_date, s.last_update_date, s.line_count,
         CASE s.r WHEN 3 THEN 'Error' WHEN 2 THEN 'In Progress' WHEN 1 THEN 'Completed' ELSE 'Not Reached' END AS status,
         s.process_flag, s.consignee_code, s.consignee_reference, s.mark, s.ssp_invoice_type, sd.customer_name
  FROM (
    SELECT customer_order_reference_nbr, file_name, min(creation_date) AS creation_date,
           max(last_update_date) AS last_update_date,
           CAST(count(*) FILTER (WHERE program = 'SSP') AS BIGINT) AS line_count,
           max(CASE WHEN left(process_flag, 1) IN ('E', 'e') THEN 3 WHEN process_flag IN ('X', 'x') THEN 2
                    WHEN process_flag IN ('P', 'p') THEN 1 ELSE 0 END) AS r,
           string_agg(process_flag, ',' ORDER BY process_flag) AS process_flag,
           max(consignee_code) AS consignee_code,
           max(consignee_reference) FILTER (WHERE program = 'SSP') AS consignee_reference,
           max(mark) AS mark, max(ssp_invoice_type) AS ssp_invoice_type, max(interchange_sender) AS snd
    FROM fw GROUP BY ALL
  ) s LEFT JOIN sd ON sd.interchange_sender = s.snd
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY last_update_date DESC NULLS FIRST,
             customer_order_reference_nbr ASC NULLS FIRST, file_name ASC NULLS FIRST) AS BIGINT) AS position
  FROM s
)
SELECT * FROM ranked WHERE position <= 50
