"""Profile tables: missing values, column roles, summary statistics and candidate prediction targets."""
