"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

import starloom.jobs

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public functions under ``starloom.jobs`` whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for module_info in pkgutil.walk_packages(starloom.jobs.__path__, "starloom.jobs."):
        for name, function in inspect.getmembers(
            import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def get_expected_sql(job: Job) -> str | None:
    """Read the DuckDB SQL for the job's expected result with default parameters, if present next to its module."""
    path = Path(inspect.getfile(inspect.unwrap(job))).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
