"""Operators for versioned plan catalogs: plans, prices and change detection between versions."""
