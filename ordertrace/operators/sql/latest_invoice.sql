-- Completion label and invoice number of each invoice step that has invoices.
SELECT customer_order_reference_nbr, file_name, program, status_label, invoice_number FROM inv_steps WHERE facts > 0
