-- The filewheel table as read: blanks and NaN as NULL.
SELECT * FROM fw
