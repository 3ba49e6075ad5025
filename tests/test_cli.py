"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from clickledger import cli
from clickledger.catalog import QUERIES
from clickledger.session import session_builder
from tests.support import add_file, make_event


@pytest.fixture(autouse=True)
def keep_session_settings(spark, monkeypatch):
    """Prevent CLI commands from changing the time zone of the shared test session."""
    timezone_conf = {
        "spark.sql.session.timeZone": spark.conf.get("spark.sql.session.timeZone")
    }
    monkeypatch.setattr(
        cli,
        "session_builder",
        lambda name: session_builder(name).config(map=timezone_conf),
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    job_commands = [[job.__name__.replace("_", "-")] for job in cli.JOBS]
    for command in [
        [],
        ["query"],
        *job_commands,
        *(["query", name] for name in QUERIES),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
        assert capsys.readouterr().out.startswith("usage: clickledger")


@pytest.mark.parametrize(
    "command",
    [
        "load-continuously --log a --jobs b --facts c",
        "produce-continuously --log a --topic b",
    ],
)
def test_poll_interval_defaults_to_five_seconds(command):
    assert cli.build_parser().parse_args(command.split()).interval == timedelta(
        seconds=5
    )


def test_streaming_pipeline_from_log_to_dashboard(tmp_path, capsys):
    log = add_file(
        tmp_path,
        "tracking",
        [make_event("24 10:00", bid=40), make_event("24 11:00", bid=2)],
    )
    publishers = add_file(
        tmp_path, "master_publisher", [{"id": 10, "publisher_name": "Alpha"}]
    )
    topic_arg = f"--topic={tmp_path}/topic"
    facts_arg = f"--facts={tmp_path}/facts"
    cli.main(["produce-once", "--log", log, topic_arg])
    cli.main(
        [
            "append-facts",
            topic_arg,
            facts_arg,
            f"--checkpoint={tmp_path}/state",
            "--batch-size=5",
        ]
    )
    sql = "SELECT publisher_name, cpc FROM view_marketing_roi"
    cli.main(["query-dashboard", facts_arg, "--publishers", publishers, "--sql", sql])
    assert "Alpha|21.0" in capsys.readouterr().out


def test_query_accepts_parameters_and_writes_output(spark, odd_data, tmp_path):
    output = str(tmp_path / "result")
    options = ["--data-dir", odd_data, "--count", "1", "--output", output]
    cli.main(["query", "top_jobs_per_company", *options])
    assert {row.place for row in spark.read.parquet(output).collect()} == {1}
