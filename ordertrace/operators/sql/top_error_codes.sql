-- Most frequent error code per order step.
SELECT customer_order_reference_nbr, file_name, step_key,
       arg_min(error_code, {'n': -n, 'c': error_code}) AS top_error_code,
       CAST(max(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS distinct_codes
FROM (SELECT customer_order_reference_nbr, file_name, step_key, error_code, count(*) AS n
      FROM stage_rows WHERE error_code IS NOT NULL GROUP BY ALL)
GROUP BY ALL
