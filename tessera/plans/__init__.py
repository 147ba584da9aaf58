"""Whole jobs: ``job(spark, tables_dir) -> DataFrame`` over parquet tables.

``sql/`` holds, for the jobs whose result can be stated exactly, the same
result written as plain SQL over views named like the tables.  The tests run
those statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The text of ``sql/<name>.sql``."""
    return (_SQL / f"{name}.sql").read_text()
