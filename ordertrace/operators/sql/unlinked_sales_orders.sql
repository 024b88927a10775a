-- Headers no order hands off to.
SELECT * FROM oh WHERE header_id NOT IN (SELECT header_id FROM linked)
