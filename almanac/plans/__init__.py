"""Jobs: each reads the landed tables under a folder and returns (or writes) a result.

Every job takes ``(spark, tables)`` where ``tables`` is the folder holding
``<name>.parquet`` for each table, plus keyword parameters with the documented defaults.
"""

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what job ``name`` returns, over the tables as views by name."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
