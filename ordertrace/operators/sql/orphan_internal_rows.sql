-- Internal rows that belong to no order, with the reason.
SELECT it.*,
       CASE WHEN it.gvi_fw_interface_line_id IS NULL THEN 'no_link'
            WHEN NOT EXISTS (SELECT 1 FROM fw WHERE fw.gvi_interface_line_id = it.gvi_fw_interface_line_id) THEN 'no_such_line'
            WHEN NOT EXISTS (SELECT 1 FROM fw WHERE fw.gvi_interface_line_id = it.gvi_fw_interface_line_id
                              AND fw.customer_order_reference_nbr = it.customer_order_reference_nbr) THEN 'other_reference'
            WHEN NOT EXISTS (SELECT 1 FROM fw WHERE fw.gvi_interface_line_id = it.gvi_fw_interface_line_id
                              AND fw.customer_order_reference_nbr = it.customer_order_reference_nbr AND fw.program <> 'SSP') THEN 'intake_line'
            ELSE 'no_file_name' END AS reason
FROM it
WHERE NOT EXISTS (SELECT 1 FROM links WHERE links.ref = it.customer_order_reference_nbr
                   AND links.line_id = it.gvi_fw_interface_line_id)
