"""Data quality: declarative rules, table profiling and revenue feed audits."""
