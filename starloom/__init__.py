"""Starloom loads and maintains dimensional data marts on Spark from declarative target and source specs."""

from starloom.operators.scd import ControlColumns
from starloom.plans.load import Load, load_once
from starloom.plans.registry import register
from starloom.plans.runlog import Run, open_run
from starloom.plans.runner import Runner
from starloom.plans.specs import (
    Field,
    SourceColumn,
    SourceSpec,
    SummarySpec,
    TargetSpec,
)
from starloom.session import build_session
from starloom.sources.layouts import Layout
from starloom.sources.mart import Mart

__all__ = [
    "ControlColumns",
    "Field",
    "Layout",
    "Load",
    "Mart",
    "Run",
    "Runner",
    "SourceColumn",
    "SourceSpec",
    "SummarySpec",
    "TargetSpec",
    "build_session",
    "load_once",
    "open_run",
    "register",
]
