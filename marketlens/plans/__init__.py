"""End-to-end jobs over the shop's tables.

Each job takes ``(spark, tables_dir)`` - the folder holding one Parquet dataset per table -
plus keyword parameters with the production defaults, and returns the result DataFrame.
Jobs that maintain a table also accept a ``target`` path and publish to it atomically.

Several jobs have a reference SQL statement beside them (``<name>.sql`` in this folder) that
states their result over the same tables registered as views under their own names; the test
suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL statement of a job, or KeyError when it has none."""
    try:
        return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    except FileNotFoundError as exc:
        raise KeyError(name) from exc


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
