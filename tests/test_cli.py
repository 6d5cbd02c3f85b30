"""Tests for the command-line interface."""

import pytest

from shelfwise import cli
from shelfwise.sources.outputs import Workspace
from tests.support import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])

    stdout = capsys.readouterr().out
    assert all(name in stdout for name in cli.discover_jobs())
    assert {"clean_users", "stream_book_means"} <= set(cli.discover_jobs())
    assert "usable_ratings" not in stdout


def test_every_job_supports_help_flag():
    jobs = cli.discover_jobs()
    parser = cli.build_parser(jobs)

    for name in jobs:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert exc_info.value.code == 0


def test_report_is_printed_and_saved(spark, awkward_dir, out_dir, capsys):
    cli.main(["top_raters", awkward_dir, "--k", "1", "--out-dir", out_dir])

    report_df = spark.read.parquet(Workspace(spark, out_dir).current("top_raters"))
    assert rows(report_df) == [(1, 25, 15)]
    assert "n_ratings" in capsys.readouterr().out


def test_options_are_passed_to_job_that_writes_files(spark, awkward_dir, out_dir):
    cli.main(["clean_users", awkward_dir, "--country", "canada", "--out-dir", out_dir])

    output_path = Workspace(spark, out_dir).current("clean_users")
    assert rows(spark.read.csv(output_path, header=True).select("user_id")) == [("25",)]
