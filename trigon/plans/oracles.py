"""DuckDB statements that state what a job returns, used to test the Spark jobs.

Each statement lives in ``sql/<job>.sql`` beside the jobs and reads the input
tables as views named after them. They are brute-force definitions (triangles
as a three-way self-join), fine for test-sized tables only.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
