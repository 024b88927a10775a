-- Invoice facts of split orders per program branch.
SELECT * FROM branch_inv
