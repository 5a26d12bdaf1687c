"""The reports: each a composition of operators over landed tables.

Every report has two layers: a function over DataFrames (``*_of``), which is
what other jobs compose, and a job function taking ``(spark, data_dir)`` that
reads the landed tables with their declared schemas and returns the result.
Where a report's result can be stated in SQL, the statement sits beside the
code as ``<report>.sql`` (DuckDB dialect, tables as views under their names);
the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def report_sql(name: str) -> str | None:
    """The SQL statement of a report, or None if it has none."""
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def report_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
