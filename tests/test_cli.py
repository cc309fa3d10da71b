"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from starloom import SourceSpec, cli
from starloom.jobs.catalog import discover_jobs
from starloom.jobs.model import FEEDS, PERSON, PERSON_FEED
from starloom.plans.runlog import now
from tests.support import column, write_registry, write_tables


@pytest.fixture
def starloom(spark, monkeypatch, data_dir, mart_dir):
    """Return a CLI runner for a mart with one valid load and one disabled load that fails if run."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    write_registry(
        data_dir, (PERSON, PERSON_FEED), (PERSON, SourceSpec("no_feed", enabled=False))
    )
    write_tables(
        data_dir,
        dim_person=[],
        fact_contact=[],
        **dict.fromkeys(FEEDS, [{"feed_id": 1}]),
    )
    return lambda *args: cli.main([*args, "--data", data_dir, "--mart", mart_dir])


def test_lists_all_jobs(capsys):
    assert cli.main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_job_accepts_typed_parameters_and_writes_output(spark, starloom, tmp_path):
    output = str(tmp_path / "result")
    assert (
        starloom(
            "job",
            "build_dim_date",
            "--set",
            "start=2024-02-28",
            "--set",
            "days=2",
            "--output",
            output,
        )
        == 0
    )
    assert column(spark.read.parquet(output), "data_date") == [
        date(2024, 2, 28),
        date(2024, 2, 29),
    ]


def test_job_sets_created_at_to_current_time(starloom, mart):
    start_time = now()
    starloom("job", "load_person_type1")
    assert start_time <= mart.read("dim_person").first().created_at <= now()


@pytest.mark.parametrize(
    "arguments", [["no_such_job"], ["setup_mart", "--set", "days=2"]]
)
def test_rejects_unknown_job_or_parameter(starloom, arguments):
    with pytest.raises(SystemExit, match=" no (job|parameter) "):
        starloom("job", *arguments)


def test_dry_runs_write_nothing(starloom, mart_dir):
    assert starloom("load", "DIM", "FACT", "--mode", "DEBUG") == 0
    assert starloom("load", "DIM", "--mode", "PREVIEW") == 1
    assert not Path(mart_dir).exists()


def test_failed_load_exits_nonzero_and_same_run_id_resumes(starloom, mart):
    assert (
        starloom("load", "DIM", "--only-enabled", "--errors-only", "--run-id", "night")
        == 0
    )
    assert starloom("load", "DIM", "--run-id", "night") == 1
    assert mart.read("dim_person").count() == 1
    assert column(mart.read("ctrl_log"), "event_status") == ["FAILED"]


def test_schedule_query_and_maintenance_commands(starloom, mart, capsys):
    for action in ("suspend", "once"):
        starloom("schedule", action)
    assert mart.read("dim_person").isEmpty()
    for action in ("resume", "once"):
        starloom("schedule", action)
    starloom("query", "SELECT concat(count(*), ' loaded') FROM dim_person")
    assert "1 loaded" in capsys.readouterr().out

    starloom("compact", "ctrl_log")
    starloom("unused")
    assert capsys.readouterr().out.count("/tables/ctrl_log/data/") == 2
