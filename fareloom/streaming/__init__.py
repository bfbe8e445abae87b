"""Structured Streaming jobs that update tables incrementally as files arrive.

Late data is never dropped, because billing events can arrive months late and must still be counted. Every job
can be restarted against the same warehouse without losing or duplicating rows.
"""
