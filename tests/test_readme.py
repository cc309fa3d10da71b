"""Tests that the README stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from starloom import Mart
from starloom.jobs.catalog import discover_jobs
from tests.support import column

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_job_is_documented():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_quick_start_runs(spark, sample_dir, mart_dir):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": sample_dir, "mart_dir": mart_dir})
    roles = set(column(Mart(spark, sample_dir, mart_dir).read("dim_role"), "role")) - {
        None
    }
    assert roles
    assert all(role == role.strip(" ").upper() for role in roles)
