-- Each amount looked up for one sales order at a time.
SELECT oh.header_id, oh.order_number,
       coalesce((SELECT sum(q) FROM (
          SELECT max(it.requested_quantity) AS q FROM it
          WHERE it.direction = 'OUTBOUND' AND it.subs_order_number_from = oh.orig_sys_document_ref
            AND it.customer_order_reference_nbr = oh.cust_po_number
            AND EXISTS (SELECT 1 FROM links WHERE links.ref = it.customer_order_reference_nbr AND links.line_id = it.gvi_fw_interface_line_id)
          GROUP BY it.gvi_internal_line_id)), 0) AS handed_off_quantity,
       coalesce((SELECT sum(ordered_quantity) FROM ol WHERE ol.header_id = oh.header_id
          AND NOT (upper(coalesce(ol.flow_status_code, '')) LIKE '%CANCEL%' OR upper(coalesce(ol.flow_status_code, '')) LIKE '%ERROR%')), 0) AS ordered_quantity,
       coalesce((SELECT sum(il.quantity_invoiced) FROM ih JOIN il ON il.customer_trx_id = ih.customer_trx_id
          WHERE upper(ih.complete_flag) = 'Y' AND ih.interface_header_attribute1 = CAST(oh.order_number AS VARCHAR)), 0) AS invoiced_quantity
FROM oh WHERE oh.header_id IN (SELECT header_id FROM linked)
