"""PySpark jobs for airline bookings, subscription revenue and plan catalogs."""

__version__ = "0.1.0"
