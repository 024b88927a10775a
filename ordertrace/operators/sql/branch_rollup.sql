-- Per split order, program and interface step.
SELECT * FROM branch_roll
