"""Daily loads and city-level analytics for rental listings and customer companies, on PySpark."""

__version__ = "0.1.0"
