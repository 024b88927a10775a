-- The stored journey table holds exactly every order's journey.
SELECT * FROM journey
