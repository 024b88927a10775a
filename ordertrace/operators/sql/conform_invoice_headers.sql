-- Invoice headers as read: blanks as NULL.
SELECT * FROM ih
