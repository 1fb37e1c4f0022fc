"""Column expressions for logic, text, numbers, timestamps, CSV, statistics and the specification columns."""
