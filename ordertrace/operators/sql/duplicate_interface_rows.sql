-- Row ids occurring more than once.
SELECT gvi_interface_line_id, CAST(sum(n) AS BIGINT) AS copies, CAST(count(*) AS BIGINT) AS versions,
       min(last_update_date) AS first_update, max(last_update_date) AS last_update
FROM (SELECT *, count(*) AS n FROM filewheel GROUP BY ALL)
GROUP BY gvi_interface_line_id HAVING sum(n) >= 2
