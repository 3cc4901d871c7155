"""Registry of runnable jobs and a loader for their reference SQL definitions."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("eventweir.streaming", "eventweir.plans")
_INCLUDE_PATTERN = re.compile(r"^-- include: (\S+)$", re.MULTILINE)
_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function of (spark, data_dir, ...) as a CLI command with the same name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def load_sql_definition(function: Job) -> str | None:
    """Load the DuckDB query equivalent to a job, or return None if there is none.

    The query is read from `<job name>.sql` next to the job's module. Each `-- include: path` line is
    replaced with the contents of that file, relative to the package root.
    """
    package = function.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return _expand_includes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def _expand_includes(sql: str) -> str:
    root = resources.files("eventweir")
    return _INCLUDE_PATTERN.sub(
        lambda match: _expand_includes((root / match[1]).read_text("utf-8")), sql
    )
