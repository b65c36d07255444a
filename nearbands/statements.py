"""DuckDB statements that state what some jobs return.

Each statement lives in ``nearbands/plans/sql/<name>.sql`` beside the job
modules, reads the input tables as views named after them, and returns the
same columns as the job.  The tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "plans" / "sql"


def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
