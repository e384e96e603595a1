"""Generic table operators: top row per key, reference integrity, merges and checks."""
