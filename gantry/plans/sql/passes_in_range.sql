SELECT * FROM passes
