-- Sales-order headers each order handed off to.
SELECT * FROM linked
