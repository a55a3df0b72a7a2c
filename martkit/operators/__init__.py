"""Generic DataFrame operators: first-row-per-key, merges, surrogate keys, SCD2, checks."""
