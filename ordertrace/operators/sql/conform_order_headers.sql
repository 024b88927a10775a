-- Sales-order headers as read: blanks as NULL.
SELECT * FROM oh
