-- Orders per creation day and customer.
WITH s AS (
  SELECT f.customer_order_reference_nbr, f.file_name, min(creation_date) AS creation_date,
         count(*) FILTER (WHERE program = 'SSP') AS line_count,
         max(CASE WHEN left(process_flag, 1) IN ('E', 'e') THEN 3 WHEN process_flag IN ('X', 'x') THEN 2
                  WHEN process_flag IN ('P', 'p') THEN 1 ELSE 0 END) AS r,
         max(interchange_sender) AS snd
  FROM fw f GROUP BY ALL
)
SELECT CAST(s.creation_date AS DATE) AS day, sd.customer_name, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(line_count) AS BIGINT) AS intake_lines, CAST(count(*) FILTER (WHERE r = 3) AS BIGINT) AS error_orders,
       CAST(count(*) FILTER (WHERE r = 2) AS BIGINT) AS in_progress_orders
FROM s LEFT JOIN sd ON sd.interchange_sender = s.snd GROUP BY ALL
