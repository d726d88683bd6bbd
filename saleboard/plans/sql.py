"""Plain-SQL statements of what some jobs compute, kept beside the jobs as .sql
files. They name the input tables directly (auction_lots, report_specs, ...)
and are written for DuckDB, so tests can check the Spark plans against an
independent engine."""

from __future__ import annotations

from importlib import resources


def load_sql(name: str, package: str = "saleboard.plans") -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()
