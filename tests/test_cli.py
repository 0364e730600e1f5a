"""Tests for the command-line interface."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from tillwise import cli
from tillwise.operators.lifetime.value import ValuationSettings


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert {"serve", *cli.JOBS} <= set(help_words)


def test_docs_match_job_docstrings():
    docs_text = " ".join(
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text().split()
    )
    for name, job in cli.JOBS.items():
        assert (
            f"### {name} {' '.join(job.__doc__.split())}".replace("``", "`")
            in docs_text
        )


def test_job_reads_settings_from_flags_and_files(spark, small_data, tmp_path):
    settings_file = tmp_path / "settings"
    output_path = str(tmp_path / "result")
    settings_file.write_text("--study-date\n2019-06-01\n")
    assert (
        cli.main(
            [
                "session_orders",
                "--data-dir",
                small_data,
                f"@{settings_file}",
                "--save-to",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).selectExpr("month(max(date_order))").first()[0]
        == 5
    )


def test_serve_with_interval_runs_until_stop_is_requested(
    spark, small_data, folder, monkeypatch
):
    first_batch_dir = folder / "recommendation_feed" / "failures" / "batch=0"
    stop_event = SimpleNamespace(
        is_set=lambda: first_batch_dir.exists() or len(spark.streams.active) < 4
    )
    monkeypatch.setattr(cli, "_stop_request", lambda: stop_event)
    assert (
        cli.main(
            [
                "serve",
                "--data-dir",
                small_data,
                "--output-dir",
                folder.path,
                "--interval",
                "1 second",
            ]
        )
        == 0
    )
    assert first_batch_dir.exists()
    assert not spark.streams.active
