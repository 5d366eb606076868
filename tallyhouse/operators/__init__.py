"""Generic DataFrame operators, parameterized by columns, keys and thresholds."""
