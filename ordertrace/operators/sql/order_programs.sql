-- Program branches per order, and whether it splits.
SELECT customer_order_reference_nbr, file_name, programs, CAST(len(programs) AS BIGINT) AS program_count,
       len(programs) >= 2 AS is_split
FROM prog_list
