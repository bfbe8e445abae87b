"""Shared column expressions for parsing, text cleaning, dates and monetary amounts."""
