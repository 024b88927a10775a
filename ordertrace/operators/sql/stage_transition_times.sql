-- Hours between consecutive timed steps of each order.
SELECT customer_order_reference_nbr, file_name, step_seq, step_key, program, prev_step_seq,
       (epoch_us(event_time) - epoch_us(prev_time)) / 3600000000.0 AS hours
FROM (SELECT *, lag(step_seq) OVER w AS prev_step_seq, lag(event_time) OVER w AS prev_time
      FROM journey WHERE event_time IS NOT NULL
      WINDOW w AS (PARTITION BY customer_order_reference_nbr, file_name ORDER BY step_seq))
WHERE prev_step_seq IS NOT NULL
