-- The status at every moment an order's rows change, from all versions holding then; equal neighbours merged.
WITH versions AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY gvi_interface_line_id, last_update_date ORDER BY
      customer_order_reference_nbr DESC NULLS LAST, file_name DESC NULLS LAST, program DESC NULLS LAST,
      line_number DESC NULLS LAST, process_flag DESC NULLS LAST) AS nth
    FROM fw WHERE last_update_date IS NOT NULL
  ) WHERE nth = 1
),
held AS (
  SELECT customer_order_reference_nbr AS ref, file_name AS file, process_flag AS flag, last_update_date AS since,
         lead(last_update_date) OVER (PARTITION BY gvi_interface_line_id ORDER BY last_update_date) AS until
  FROM versions
),
moments AS (SELECT ref, file, since AS moment FROM held UNION SELECT ref, file, until FROM held WHERE until IS NOT NULL),
states AS (
  SELECT m.ref, m.file, m.moment, CASE WHEN count(h.since) > 0 THEN
           CASE WHEN bool_or(upper(coalesce(h.flag, '')) LIKE 'E%') THEN 'Error'
                WHEN bool_or(upper(coalesce(h.flag, '')) = 'X') THEN 'In Progress'
                WHEN bool_or(upper(coalesce(h.flag, '')) = 'P') THEN 'Completed' ELSE 'Not Reached' END END AS status
  FROM moments m LEFT JOIN held h
    ON coalesce(h.ref, chr(1)) = coalesce(m.ref, chr(1)) AND coalesce(h.file, chr(1)) = coalesce(m.file, chr(1))
   AND h.since <= m.moment AND (h.until IS NULL OR h.until > m.moment)
  GROUP BY ALL
),
turns AS (
  SELECT * FROM (SELECT *, lag(status) OVER (PARTITION BY ref, file ORDER BY moment) AS earlier,
                 row_number() OVER (PARTITION BY ref, file ORDER BY moment) AS nth FROM states)
  WHERE nth = 1 OR status IS DISTINCT FROM earlier
)
SELECT * FROM (
  SELECT ref AS customer_order_reference_nbr, file AS file_name, moment AS valid_from,
         lead(moment) OVER (PARTITION BY ref, file ORDER BY moment) AS valid_to, status
  FROM turns
) WHERE status IS NOT NULL
