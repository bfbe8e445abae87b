"""Jobs that read sources and write tables: full builds, incremental merges and catalog capture."""
