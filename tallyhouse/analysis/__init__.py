"""Retail analytics, implemented as DataFrame transformations on sales lines and listings."""
