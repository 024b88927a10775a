-- Files per reference.
SELECT customer_order_reference_nbr, CAST(count(DISTINCT file_name) AS BIGINT) AS file_count,
       coalesce(list(DISTINCT file_name ORDER BY file_name) FILTER (WHERE file_name IS NOT NULL), []::VARCHAR[]) AS files,
       bool_or(file_name IS NULL) AS has_null_file, CAST(count(*) AS BIGINT) AS row_count
FROM fw WHERE customer_order_reference_nbr IS NOT NULL GROUP BY ALL
