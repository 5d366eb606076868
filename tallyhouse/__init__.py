"""Load, clean, audit and analyse retail sales data with PySpark."""
