"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from sluicebox import cli
from sluicebox.catalog import discover_jobs
from sluicebox.sources.scratch import make_unique_name
from tests.compare import collect_rows
from tests.tables import SCHEMAS, add_file, as_published, trip


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_list_shows_all_jobs_with_descriptions(command, capsys):
    assert command("list") == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == discover_jobs().keys()


def test_sql_queries_layers_created_by_build(spark, command, tmp_path):
    rows = [as_published(trip(total_amount=amount)) for amount in (10, 10, 13, 60)]
    add_file(tmp_path, "cabs-2023-03", rows, SCHEMAS["landing_2023_03"])
    landing_args = [
        "--landing",
        tmp_path,
        "--months",
        "2023-03",
        "--file-pattern",
        "cabs-%Y-%m.parquet",
    ]
    warehouse_args = ["--warehouse", tmp_path / "tables", "--namespace"]
    rule_args = [
        "--max-total-amount",
        50,
        "--rule",
        "even",
        "validity",
        "total_amount % 2 = 0",
    ]
    assert (
        command(
            "build", *landing_args, *rule_args, *warehouse_args, make_unique_name("cli")
        )
        == 0
    )
    query_args = [
        "SELECT total_amount FROM trusted_trips",
        "--output",
        tmp_path / "answer",
    ]
    assert command("sql", *query_args, *warehouse_args, make_unique_name("cli")) == 0
    assert collect_rows(spark.read.parquet(str(tmp_path / "answer"))) == [(10.0,)]


def test_run_prints_job_result(command, odd_dir, capsys):
    assert command("run", "duplicate_report", "--data", odd_dir) == 0
    assert "duplicates_removed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["silver_preview", "amended_trip_upsert", "stream_silver_dedup"]
)
def test_run_accepts_custom_period(spark, command, tmp_path, job):
    add_file(tmp_path / "in", "trips", [trip(), trip("2025-03-01", total_amount=7)])
    period_args = ["--period-start", "2025-01-01", "--period-end", "2026-01-01"]
    assert (
        command(
            "run",
            job,
            "--data",
            tmp_path / "in",
            *period_args,
            "--output",
            tmp_path / job
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / job)).select("total_amount")
    ) == [(7.0,)]


def test_run_rejects_warehouse_option_when_job_writes_no_tables(
    command, odd_dir, tmp_path
):
    with pytest.raises(SystemExit, match="stores no tables"):
        command("run", "duplicate_report", "--data", odd_dir, "--warehouse", tmp_path)


def test_successive_commands_update_persisted_layers(spark, command, tmp_path, capsys):
    def run_with_warehouse(*args):
        warehouse_args = [
            "--warehouse",
            tmp_path / "tables",
            "--namespace",
            make_unique_name("cli"),
        ]
        assert command(*args, *warehouse_args) == 0
        return capsys.readouterr().out

    add_file(tmp_path, "landing_2023_03", [as_published(trip())])
    corrected_file = add_file(
        tmp_path, "landing_corrected", [as_published(trip(total_amount=21.5))]
    )
    assert "20.0" in run_with_warehouse("add-month", "2023-03", "--landing", tmp_path)
    assert "removed" in run_with_warehouse("restate", "2023-03", corrected_file)
    assert "21.5" in run_with_warehouse("stage", "analyse")
    run_with_warehouse("stage", "validate", "--max-total-amount", 21)
    assert "total_amount_within_cap" in run_with_warehouse("history", "--rows", 1)
