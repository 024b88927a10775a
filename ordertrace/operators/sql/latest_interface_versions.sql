-- Latest version of each row id: newest update (NULL oldest), then largest values left to right.
SELECT gvi_interface_line_id, customer_order_reference_nbr, file_name, program, line_number, process_flag, error_code,
       manufacturers_article_code, buyers_article_code, requested_quantity, consignee_code, consignee_reference, mark,
       ssp_invoice_type, interchange_sender, creation_date, last_update_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY gvi_interface_line_id
    ORDER BY last_update_date DESC NULLS LAST, customer_order_reference_nbr DESC NULLS LAST, file_name DESC NULLS LAST,
             program DESC NULLS LAST, line_number DESC NULLS LAST, process_flag DESC NULLS LAST,
             error_code DESC NULLS LAST, manufacturers_article_code DESC NULLS LAST,
             buyers_article_code DESC NULLS LAST, requested_quantity DESC NULLS LAST, consignee_code DESC NULLS LAST,
             consignee_reference DESC NULLS LAST, mark DESC NULLS LAST, ssp_invoice_type DESC NULLS LAST,
             interchange_sender DESC NULLS LAST, creation_date DESC NULLS LAST) AS rn
  FROM filewheel
) WHERE rn = 1
