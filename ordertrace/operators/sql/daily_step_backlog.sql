-- Each order's furthest step at the end of each day with an entry, looked up day by day.
WITH entries AS (
  SELECT customer_order_reference_nbr AS ref, file_name AS file, rank, min(day) AS day FROM (
    SELECT customer_order_reference_nbr, file_name, CAST(creation_date AS DATE) AS day,
           CASE step_key WHEN 'gvi_filewheel_ssp' THEN 0 WHEN 'gvi_filewheel_normal' THEN 1
                         WHEN 'gvi_internal_inbound' THEN 2 ELSE 3 END AS rank FROM stage_rows
    UNION ALL SELECT customer_order_reference_nbr, file_name, CAST(header_creation_date AS DATE), 4 FROM facts
    UNION ALL SELECT customer_order_reference_nbr, file_name, CAST(invoice_creation_date AS DATE), 5 FROM inv_facts
  ) WHERE day IS NOT NULL GROUP BY ALL
),
days AS (SELECT DISTINCT day FROM entries),
steps AS (SELECT unnest(['gvi_filewheel_ssp', 'gvi_filewheel_normal', 'gvi_internal_inbound', 'gvi_internal_outbound',
                         'gom_order_status', 'gom_invoice_status']) AS step_key, unnest(range(6)) AS rank),
standing AS (
  SELECT day, rank, count(*) AS waiting FROM (
    SELECT d.day, e.ref, e.file, max(e.rank) AS rank FROM days d JOIN entries e ON e.day <= d.day GROUP BY ALL
  ) GROUP BY ALL
)
SELECT d.day, s.step_key, (SELECT count(*) FROM entries e WHERE e.day = d.day AND e.rank = s.rank) AS entered,
       coalesce(w.waiting, 0) AS waiting
FROM days d CROSS JOIN steps s LEFT JOIN standing w ON w.day = d.day AND w.rank = s.rank
