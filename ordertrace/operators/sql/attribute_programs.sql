-- Sales-order facts with the program named in their attribute.
SELECT * FROM facts_p
