"""Consolidation of three reservation feeds into one booking table, and the traffic reports built on it."""
