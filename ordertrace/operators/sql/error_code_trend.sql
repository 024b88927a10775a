-- Error-flagged rows per day, step and error code.
SELECT CAST(coalesce(last_update_date, creation_date) AS DATE) AS day, step_key, error_code,
       CAST(count(*) AS BIGINT) AS error_rows,
       CAST(count(DISTINCT (customer_order_reference_nbr, file_name)) AS BIGINT) AS orders
FROM stage_rows
WHERE left(process_flag, 1) IN ('E', 'e') AND coalesce(last_update_date, creation_date) IS NOT NULL
GROUP BY ALL
