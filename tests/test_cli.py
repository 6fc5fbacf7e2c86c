"""Tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_output_tables_can_be_listed_and_read(messy_dir, tmp_path, capsys):
    output_dir = str(tmp_path / "out")
    export_dir = str(tmp_path / "saved")
    job_args = [
        "stream_alert_counts",
        "--source-dir",
        messy_dir,
        "--output-dir",
        output_dir,
    ]
    cli.main([*job_args, "--max-files", "1"])
    cli.main(["list_tables", "--warehouse-dir", output_dir])
    assert "monitors/alert_counts" in capsys.readouterr().out

    table_args = ["--warehouse-dir", output_dir, "--table", "monitors/alert_counts"]
    cli.main(["read_table", *table_args, "--limit", "2", "--save", export_dir])
    assert pq.read_table(export_dir).num_rows == 2


def test_options_are_parsed_by_parameter_type():
    parse = cli.build_parser().parse_args
    args = parse(
        ["retention_purge", "--source-dir", "x", "--as-of", "2025-03-01", "--days", "7"]
    )
    assert (args.as_of.month, args.days, args.output_dir) == (3, 7, None)
    args = parse(["bronze_cdc_upsert", "--source-dir", "x", "--continuous"])
    assert (args.continuous, args.interval) == (True, "30 seconds")


def test_every_job_has_help_and_is_in_the_readme(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"`{name}`" in readme
