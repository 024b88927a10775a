-- Internal rows with the orders they belong to.
SELECT * FROM corr
