-- The seven raw tables as the jobs read them: blank strings and NaN doubles as NULL.
fw AS (
  SELECT gvi_interface_line_id,
         NULLIF(customer_order_reference_nbr, '') AS customer_order_reference_nbr,
         NULLIF(file_name, '') AS file_name,
         NULLIF(program, '') AS program,
         line_number,
         NULLIF(process_flag, '') AS process_flag,
         NULLIF(error_code, '') AS error_code,
         NULLIF(manufacturers_article_code, '') AS manufacturers_article_code,
         NULLIF(buyers_article_code, '') AS buyers_article_code,
         CASE WHEN isnan(requested_quantity) THEN NULL ELSE requested_quantity END AS requested_quantity,
         NULLIF(consignee_code, '') AS consignee_code,
         NULLIF(consignee_reference, '') AS consignee_reference,
         NULLIF(mark, '') AS mark,
         NULLIF(ssp_invoice_type, '') AS ssp_invoice_type,
         NULLIF(interchange_sender, '') AS interchange_sender,
         creation_date, last_update_date
  FROM filewheel
),
it AS (
  SELECT gvi_internal_line_id, gvi_fw_interface_line_id,
         NULLIF(customer_order_reference_nbr, '') AS customer_order_reference_nbr,
         NULLIF(program, '') AS program,
         NULLIF(direction, '') AS direction,
         line_number,
         NULLIF(process_flag, '') AS process_flag,
         NULLIF(error_code, '') AS error_code,
         NULLIF(item_code, '') AS item_code,
         CASE WHEN isnan(requested_quantity) THEN NULL ELSE requested_quantity END AS requested_quantity,
         NULLIF(subs_order_number_from, '') AS subs_order_number_from,
         creation_date, last_update_date
  FROM internal
),
oh AS (
  SELECT header_id, NULLIF(cust_po_number, '') AS cust_po_number,
         NULLIF(orig_sys_document_ref, '') AS orig_sys_document_ref, order_number,
         NULLIF(flow_status_code, '') AS flow_status_code, NULLIF(attribute13, '') AS attribute13, creation_date
  FROM order_headers
),
ol AS (
  SELECT line_id, header_id, line_number, NULLIF(ordered_item, '') AS ordered_item,
         CASE WHEN isnan(ordered_quantity) THEN NULL ELSE ordered_quantity END AS ordered_quantity,
         NULLIF(flow_status_code, '') AS flow_status_code, creation_date, last_update_date
  FROM order_lines
),
ih AS (
  SELECT customer_trx_id, NULLIF(trx_number, '') AS trx_number, NULLIF(complete_flag, '') AS complete_flag,
         NULLIF(interface_header_attribute1, '') AS interface_header_attribute1, creation_date
  FROM invoice_headers
),
il AS (
  SELECT customer_trx_line_id, customer_trx_id, line_number,
         CASE WHEN isnan(quantity_invoiced) THEN NULL ELSE quantity_invoiced END AS quantity_invoiced, creation_date
  FROM invoice_lines
),
sd AS (
  SELECT NULLIF(interchange_sender, '') AS interchange_sender, NULLIF(customer_name, '') AS customer_name FROM senders
),
-- Correlated internal rows: same ref and a routed (non-SSP) filewheel row of the order.
links AS (
  SELECT DISTINCT customer_order_reference_nbr AS ref, file_name, gvi_interface_line_id AS line_id
  FROM fw
  WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL
    AND program IS NOT NULL AND program <> 'SSP'
),
corr AS (
  SELECT it.customer_order_reference_nbr, links.file_name, it.gvi_internal_line_id, it.gvi_fw_interface_line_id,
         it.program, it.direction, it.line_number, it.process_flag, it.error_code, it.item_code,
         it.requested_quantity, it.subs_order_number_from, it.creation_date, it.last_update_date
  FROM it JOIN links ON it.customer_order_reference_nbr = links.ref AND it.gvi_fw_interface_line_id = links.line_id
),
orders_k AS (
  SELECT DISTINCT customer_order_reference_nbr, file_name FROM fw
  WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL
),
-- Program branches: routed filewheel programs first, then internal-only ones, each by code point.
prog_rows AS (
  SELECT customer_order_reference_nbr, file_name, program, min(origin) AS origin FROM (
    SELECT customer_order_reference_nbr, file_name, program, 0 AS origin FROM fw
    WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL AND program IS NOT NULL AND program <> 'SSP'
    UNION ALL
    SELECT customer_order_reference_nbr, file_name, program, 1 FROM corr WHERE program IS NOT NULL
  ) GROUP BY ALL
),
prog_list AS (
  SELECT o.customer_order_reference_nbr, o.file_name,
         coalesce(list(p.program ORDER BY p.origin, p.program) FILTER (WHERE p.program IS NOT NULL), []::VARCHAR[]) AS programs
  FROM orders_k o LEFT JOIN prog_rows p USING (customer_order_reference_nbr, file_name)
  GROUP BY ALL
),
branches AS (
  SELECT customer_order_reference_nbr, file_name, unnest(programs) AS program,
         generate_subscripts(programs, 1) - 1 AS branch_index
  FROM prog_list WHERE len(programs) >= 2
),
-- Sales orders reached through hand-off document references.
linked AS (
  SELECT h.customer_order_reference_nbr, h.file_name, oh.*
  FROM (SELECT DISTINCT customer_order_reference_nbr, file_name, subs_order_number_from FROM corr
        WHERE direction = 'OUTBOUND' AND subs_order_number_from IS NOT NULL) h
  JOIN oh ON oh.cust_po_number = h.customer_order_reference_nbr AND oh.orig_sys_document_ref = h.subs_order_number_from
),
facts AS (
  SELECT DISTINCT l.customer_order_reference_nbr, l.file_name, l.creation_date AS header_creation_date,
         ol.creation_date AS line_creation_date, l.flow_status_code, l.attribute13, l.order_number
  FROM linked l JOIN ol ON ol.header_id = l.header_id
),
facts_p AS (
  SELECT *,
         CASE WHEN regexp_extract(attribute13, '(?i)PROGRAM:[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^;]+)', 1) = '' THEN NULL
              ELSE upper(regexp_replace(regexp_extract(attribute13, '(?i)PROGRAM:[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^;]+)', 1),
                   '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g'))
         END AS program
  FROM facts
),
inv_facts AS (
  SELECT DISTINCT n.customer_order_reference_nbr, n.file_name, ih.creation_date AS invoice_creation_date,
         il.creation_date AS line_creation_date, ih.customer_trx_id, ih.trx_number, ih.complete_flag,
         ih.interface_header_attribute1
  FROM (SELECT DISTINCT customer_order_reference_nbr, file_name, CAST(order_number AS VARCHAR) AS order_text
        FROM facts WHERE order_number IS NOT NULL) n
  JOIN ih ON ih.interface_header_attribute1 = n.order_text
  JOIN il ON il.customer_trx_id = ih.customer_trx_id
),
branch_inv AS (
  SELECT f.customer_order_reference_nbr, f.file_name, b.program, f.invoice_creation_date, f.line_creation_date,
         f.customer_trx_id, f.trx_number, f.complete_flag, f.interface_header_attribute1
  FROM inv_facts f
  JOIN (SELECT DISTINCT fp.customer_order_reference_nbr, fp.file_name, fp.program, CAST(fp.order_number AS VARCHAR) AS order_text
        FROM facts_p fp JOIN branches b USING (customer_order_reference_nbr, file_name, program)
        WHERE fp.order_number IS NOT NULL) b
    ON b.customer_order_reference_nbr = f.customer_order_reference_nbr AND b.file_name = f.file_name
   AND b.order_text = f.interface_header_attribute1
)
,
-- Interface stage rows of orders with a complete key.
stage_rows AS (
  SELECT customer_order_reference_nbr, file_name,
         CASE WHEN program = 'SSP' THEN 'gvi_filewheel_ssp' ELSE 'gvi_filewheel_normal' END AS step_key,
         program, process_flag, error_code, line_number, creation_date, last_update_date
  FROM fw
  WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL AND program IS NOT NULL
  UNION ALL
  SELECT customer_order_reference_nbr, file_name,
         CASE WHEN direction IS NULL THEN 'gvi_internal_inbound' ELSE 'gvi_internal_outbound' END,
         program, process_flag, error_code, line_number, creation_date, last_update_date
  FROM corr WHERE direction IS NULL OR direction = 'OUTBOUND'
),
stage_ranked AS (
  SELECT *,
         CASE WHEN left(process_flag, 1) IN ('E', 'e') THEN 3 WHEN process_flag IN ('X', 'x') THEN 2
              WHEN process_flag IN ('P', 'p') THEN 1 ELSE 0 END AS r,
         CASE WHEN creation_date IS NULL THEN last_update_date WHEN last_update_date IS NULL THEN creation_date
              ELSE greatest(creation_date, last_update_date) END AS ts
  FROM stage_rows
),
stage_roll AS (
  SELECT customer_order_reference_nbr, file_name, step_key,
         CASE max(r) WHEN 3 THEN 'Error' WHEN 2 THEN 'In Progress' WHEN 1 THEN 'Completed' ELSE 'Not Reached' END AS status,
         max(ts) AS event_time, CAST(count(*) AS BIGINT) AS line_count,
         arg_min(error_code, {'n': line_number IS NULL, 'l': coalesce(line_number, 0), 'c': error_code})
           FILTER (WHERE error_code IS NOT NULL) AS error_code
  FROM stage_ranked GROUP BY ALL
),
branch_roll AS (
  SELECT s.customer_order_reference_nbr, s.file_name, s.program, s.step_key,
         CASE max(r) WHEN 3 THEN 'Error' WHEN 2 THEN 'In Progress' WHEN 1 THEN 'Completed' ELSE 'Not Reached' END AS status,
         max(ts) AS event_time, CAST(count(*) AS BIGINT) AS line_count, CAST(NULL AS VARCHAR) AS error_code
  FROM stage_ranked s JOIN branches b USING (customer_order_reference_nbr, file_name, program)
  WHERE s.step_key <> 'gvi_filewheel_ssp'
  GROUP BY ALL
),
owners AS (
  SELECT customer_order_reference_nbr, file_name, CAST(NULL AS VARCHAR) AS program FROM prog_list WHERE len(programs) < 2
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, program FROM branches
),
so_rows AS (
  SELECT f.*, NULL AS owner FROM facts_p f JOIN prog_list p USING (customer_order_reference_nbr, file_name)
  WHERE len(p.programs) < 2
  UNION ALL
  SELECT f.*, f.program AS owner FROM facts_p f JOIN branches b USING (customer_order_reference_nbr, file_name, program)
),
so_agg AS (
  SELECT customer_order_reference_nbr, file_name, owner, count(*) AS n,
         bool_and(upper(flow_status_code) = 'CLOSED') FILTER (WHERE flow_status_code IS NOT NULL) AS all_done,
         max(header_creation_date) AS event_time,
         arg_max(flow_status_code, {'t': coalesce(header_creation_date, TIMESTAMP '1970-01-01'), 'o': order_number, 's': flow_status_code})
           FILTER (WHERE flow_status_code IS NOT NULL) AS latest_status,
         arg_max(order_number, {'t': coalesce(header_creation_date, TIMESTAMP '1970-01-01'), 'o': order_number})
           FILTER (WHERE order_number IS NOT NULL) AS latest_number
  FROM so_rows GROUP BY ALL
),
so_steps AS (
  SELECT o.customer_order_reference_nbr, o.file_name, o.program,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 'Not Reached' WHEN coalesce(a.all_done, false) THEN 'Completed' ELSE 'In Progress' END AS status,
         a.event_time, CAST(coalesce(a.n, 0) AS BIGINT) AS line_count,
         a.latest_status AS flow_status_code, CAST(a.latest_number AS VARCHAR) AS order_number, a.n AS facts
  FROM owners o LEFT JOIN so_agg a
    ON a.customer_order_reference_nbr = o.customer_order_reference_nbr AND a.file_name = o.file_name
   AND a.owner IS NOT DISTINCT FROM o.program
),
inv_rows AS (
  SELECT f.*, CAST(NULL AS VARCHAR) AS owner FROM inv_facts f JOIN prog_list p USING (customer_order_reference_nbr, file_name)
  WHERE len(p.programs) < 2
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, invoice_creation_date, line_creation_date, customer_trx_id, trx_number,
         complete_flag, interface_header_attribute1, program AS owner
  FROM branch_inv
),
inv_agg AS (
  SELECT customer_order_reference_nbr, file_name, owner, count(*) AS n,
         bool_and(upper(complete_flag) = 'Y') FILTER (WHERE complete_flag IS NOT NULL) AS all_done,
         max(invoice_creation_date) AS event_time,
         arg_max(complete_flag, {'t': coalesce(invoice_creation_date, TIMESTAMP '1970-01-01'), 'i': customer_trx_id, 'f': complete_flag})
           FILTER (WHERE complete_flag IS NOT NULL) AS latest_flag,
         arg_max(trx_number, {'t': coalesce(invoice_creation_date, TIMESTAMP '1970-01-01'), 'i': customer_trx_id})
           FILTER (WHERE trx_number IS NOT NULL) AS latest_number
  FROM inv_rows GROUP BY ALL
),
inv_steps AS (
  SELECT o.customer_order_reference_nbr, o.file_name, o.program,
         CASE WHEN coalesce(a.n, 0) = 0 THEN 'Not Reached' WHEN coalesce(a.all_done, false) THEN 'Completed' ELSE 'In Progress' END AS status,
         a.event_time, CAST(coalesce(a.n, 0) AS BIGINT) AS line_count,
         CASE WHEN a.latest_flag IS NULL THEN NULL WHEN upper(a.latest_flag) = 'Y' THEN 'COMPLETE' ELSE 'INCOMPLETE' END AS status_label,
         a.latest_number AS invoice_number, a.n AS facts
  FROM owners o LEFT JOIN inv_agg a
    ON a.customer_order_reference_nbr = o.customer_order_reference_nbr AND a.file_name = o.file_name
   AND a.owner IS NOT DISTINCT FROM o.program
),
scaffold AS (
  SELECT p.customer_order_reference_nbr, p.file_name, p.programs, len(p.programs) AS n,
         s.step_seq, s.step_key, CAST(NULL AS VARCHAR) AS program
  FROM prog_list p,
       (VALUES (0, 'gvi_filewheel_ssp'), (1, 'gvi_filewheel_normal'), (2, 'gvi_internal_inbound'),
               (3, 'gvi_internal_outbound'), (4, 'gom_order_status'), (5, 'gom_invoice_status')) s(step_seq, step_key)
  WHERE len(p.programs) < 2
  UNION ALL
  SELECT p.customer_order_reference_nbr, p.file_name, p.programs, len(p.programs), s.step_seq, s.step_key, NULL
  FROM prog_list p, (VALUES (0, 'gvi_filewheel_ssp'), (1, 'order_split')) s(step_seq, step_key)
  WHERE len(p.programs) >= 2
  UNION ALL
  SELECT b.customer_order_reference_nbr, b.file_name, p.programs, len(p.programs),
         CASE s.k WHEN 0 THEN 2 + b.branch_index ELSE 1 + s.k + len(p.programs) + 4 * b.branch_index END,
         s.step_key, b.program
  FROM branches b JOIN prog_list p USING (customer_order_reference_nbr, file_name),
       (VALUES (0, 'gvi_filewheel_normal'), (1, 'gvi_internal_inbound'), (2, 'gvi_internal_outbound'),
               (3, 'gom_order_status'), (4, 'gom_invoice_status')) s(k, step_key)
),
step_vals AS (
  SELECT customer_order_reference_nbr, file_name, step_key, CAST(NULL AS VARCHAR) AS program, status, event_time,
         line_count, error_code, CAST(NULL AS VARCHAR) AS flow_status_code, CAST(NULL AS VARCHAR) AS order_number,
         CAST(NULL AS VARCHAR) AS invoice_number
  FROM stage_roll
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, step_key, program, status, event_time, line_count, error_code,
         NULL, NULL, NULL
  FROM branch_roll
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, 'gom_order_status', program, status, event_time, line_count, NULL,
         flow_status_code, order_number, NULL
  FROM so_steps
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, 'gom_invoice_status', program, status, event_time, line_count, NULL,
         status_label, NULL, invoice_number
  FROM inv_steps
),
journey AS (
  SELECT s.customer_order_reference_nbr, s.file_name, CAST(s.step_seq AS BIGINT) AS step_seq, s.step_key,
         CASE WHEN s.step_key = 'order_split' THEN 'Order split (' || s.n || ' branches)'
              ELSE (CASE s.step_key WHEN 'gvi_filewheel_ssp' THEN 'Intake (SSP)' WHEN 'gvi_filewheel_normal' THEN 'Routing'
                      WHEN 'gvi_internal_inbound' THEN 'Validation' WHEN 'gvi_internal_outbound' THEN 'Hand-off'
                      WHEN 'gom_order_status' THEN 'Sales order' WHEN 'gom_invoice_status' THEN 'Invoice' END)
                   || CASE WHEN s.program IS NOT NULL THEN ' (' || s.program || ')' ELSE '' END
         END AS step,
         CASE s.step_key WHEN 'gvi_filewheel_ssp' THEN 'Order lines received on the intake interface'
              WHEN 'gvi_filewheel_normal' THEN 'Lines routed from intake to a program'
              WHEN 'gvi_internal_inbound' THEN 'Internal validation of the routed lines'
              WHEN 'gvi_internal_outbound' THEN 'Lines handed off to order management'
              WHEN 'gom_order_status' THEN 'Sales order created in order management'
              WHEN 'gom_invoice_status' THEN 'Invoice issued for the sales order'
              WHEN 'order_split' THEN 'The order was split into program branches' END AS description,
         CASE WHEN s.step_key LIKE 'gom%' THEN 'GOM' ELSE 'GVI' END AS source_db,
         CASE WHEN s.step_key = 'order_split' THEN 'Completed' ELSE coalesce(v.status, 'Not Reached') END AS status,
         v.event_time,
         CASE WHEN s.step_key = 'order_split' THEN NULL ELSE CAST(coalesce(v.line_count, 0) AS BIGINT) END AS line_count,
         v.error_code, s.program,
         CASE WHEN s.step_key = 'order_split' THEN s.programs END AS programs,
         v.flow_status_code, v.order_number, v.invoice_number,
         s.step_key = 'order_split' AS hide_lines
  FROM scaffold s LEFT JOIN step_vals v
    ON v.customer_order_reference_nbr = s.customer_order_reference_nbr AND v.file_name = s.file_name
   AND v.step_key = s.step_key AND v.program IS NOT DISTINCT FROM s.program
),
sales_lines AS (
  SELECT DISTINCT l.customer_order_reference_nbr, l.file_name, ol.line_number, ol.ordered_item, ol.ordered_quantity,
         ol.flow_status_code, ol.last_update_date, l.attribute13
  FROM linked l JOIN ol ON ol.header_id = l.header_id
),
line_rows AS (
  SELECT customer_order_reference_nbr, file_name, 0 AS stage_rank, 'GVI_INTERNAL' AS stage, program, direction,
         line_number AS line_no, process_flag, error_code, item_code, requested_quantity, last_update_date
  FROM corr
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, 1, 'GVI_FILEWHEEL', program, NULL, line_number, process_flag,
         error_code, coalesce(manufacturers_article_code, buyers_article_code), requested_quantity, last_update_date
  FROM fw WHERE customer_order_reference_nbr IS NOT NULL AND file_name IS NOT NULL
  UNION ALL
  SELECT customer_order_reference_nbr, file_name, 2, 'GOM_ORDER',
         CASE WHEN regexp_extract(attribute13, '(?i)PROGRAM:[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^;]+)', 1) = '' THEN NULL
              ELSE upper(regexp_replace(regexp_extract(attribute13, '(?i)PROGRAM:[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]*([^;]+)', 1),
                   '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]+$', '', 'g')) END,
         NULL, line_number,
         CASE WHEN flow_status_code IS NULL THEN NULL WHEN upper(flow_status_code) = 'CLOSED' THEN 'P'
              WHEN upper(flow_status_code) LIKE '%CANCEL%' OR upper(flow_status_code) LIKE '%ERROR%' THEN 'E' ELSE 'X' END,
         NULL, ordered_item, ordered_quantity, last_update_date
  FROM sales_lines
),
lines AS (
  SELECT customer_order_reference_nbr, file_name,
         CAST(row_number() OVER (PARTITION BY customer_order_reference_nbr, file_name
              ORDER BY stage_rank, line_no ASC NULLS LAST, program ASC NULLS FIRST, direction ASC NULLS FIRST,
                       process_flag ASC NULLS FIRST, error_code ASC NULLS FIRST, item_code ASC NULLS FIRST,
                       requested_quantity ASC NULLS FIRST, last_update_date ASC NULLS FIRST) AS BIGINT) AS line_seq,
         stage, program, direction, CAST(line_no AS VARCHAR) AS line_number, process_flag, error_code, item_code,
         requested_quantity, last_update_date
  FROM line_rows
),
step_line_rows AS (
  SELECT l.*, j.step_seq,
         CAST(row_number() OVER (PARTITION BY l.customer_order_reference_nbr, l.file_name, j.step_seq ORDER BY l.line_seq) - 1 AS BIGINT) AS step_index
  FROM lines l JOIN journey j
    ON j.customer_order_reference_nbr = l.customer_order_reference_nbr AND j.file_name = l.file_name
   AND (
        (j.step_key = 'gvi_internal_inbound' AND l.stage = 'GVI_INTERNAL' AND l.direction IS NULL
           AND (j.program IS NULL OR l.program = j.program))
     OR (j.step_key = 'gvi_internal_outbound' AND l.stage = 'GVI_INTERNAL' AND l.direction = 'OUTBOUND'
           AND (j.program IS NULL OR l.program = j.program))
     OR (j.step_key = 'gvi_filewheel_ssp' AND l.stage = 'GVI_FILEWHEEL' AND l.program = 'SSP')
     OR (j.step_key = 'gvi_filewheel_normal' AND l.stage = 'GVI_FILEWHEEL'
           AND ((j.program IS NULL AND l.program IS DISTINCT FROM 'SSP') OR l.program = j.program))
     OR (j.step_key = 'gom_order_status' AND l.stage = 'GOM_ORDER' AND (j.program IS NULL OR l.program = j.program))
   )
)
