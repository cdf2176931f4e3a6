"""Registry of built-in jobs, with reference SQL for most of them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "maintenance",
    "quality",
    "reports",
    "streaming",
    "sketches",
    "graphs",
    "models",
)


def all_jobs() -> dict[str, Job]:
    """Return the public functions of each `jobs` module by name. Each takes a SparkSession and a data directory."""
    modules = [import_module(f"playmart.{package}.jobs") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def plain_sql(job: Job) -> str | None:
    """Return a job's reference DuckDB query from `sql/<job>.sql` in its package, or None if it has none.

    The queries read the input tables and favor clarity over scalability. Tests compare job output against them.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
