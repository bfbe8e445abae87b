"""Reference DuckDB SQL for the queries with exact results, run against a view named ``documents``."""

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")

LINE_DEDUP_SQL = (_SQL_DIR / "line_dedup.sql").read_text(encoding="utf-8")
JACCARD_GROUPS_SQL = (_SQL_DIR / "jaccard_groups.sql").read_text(encoding="utf-8")
