-- Every order's journey, one row per step.
SELECT * FROM journey
