"""Table-level operators: each takes and returns DataFrames and uses native expressions."""
