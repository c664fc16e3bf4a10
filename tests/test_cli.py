"""Tests for the CLI and its configuration."""

import re
from datetime import datetime
from pathlib import Path

import pytest

from studyloom import cli
from studyloom.connections import Connections
from studyloom.jobs import all_jobs
from studyloom.sources.landed import RESPONSE_TABLES
from tests.support import to_multiset

ROOT = Path(__file__).parent.parent


def test_runs_job_with_cli_options(spark, small, tmp_path):
    path_args = [
        "--source",
        small,
        "--target",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "full_load",
            *path_args,
            "--as-of",
            "2024-01-02T03:04:05.678+01:00",
            "--tables",
            "report_table",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert to_multiset(result_df, "table_name", "TimeStamp") == {
        ("report_table", datetime(2024, 1, 2, 2, 4, 5)): 1
    }


@pytest.mark.parametrize(
    "arguments",
    [["report_table"], ["report_table", "--source=a", "--target=b", "--tables=c"]],
)
def test_rejects_invalid_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)


def test_every_job_is_listed_and_documented(capsys):
    cli.main([])
    stdout = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text()
    assert [
        name
        for name in all_jobs()
        if f"{name}: " not in stdout or f"`{name}`" not in readme
    ] == []


def test_set_option_overrides_job_parameters(spark, small, tmp_path):
    path_args = [
        "--source",
        small,
        "--target",
        str(tmp_path / "warehouse"),
        "--output",
        str(tmp_path / "result"),
    ]
    cli.main(
        [
            "flatten_to_columns",
            *path_args,
            "--set",
            "table='registry_studies'",
            "--set",
            "leaf_names=['nctId']",
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert (
        result_df.columns == ["response_id", "request_key", "nctId"]
        and not result_df.dropna().isEmpty()
    )


def test_example_connections_read_secrets_from_environment(monkeypatch):
    example_path = ROOT / "connections.example.toml"
    # These secrets are dummy test values.
    for env_var in re.findall(r"\w+_(?:USER|PASSWORD|TOKEN)", example_path.read_text()):
        monkeypatch.setenv(env_var, f"made-up {env_var}")
    connections = Connections.read(str(example_path))
    apis = connections.apis()
    tables = connections.source_tables()
    reporting_db = connections.reporting_database()
    assert apis.keys() == {*RESPONSE_TABLES, "submission_lists", "oversight_exports"}
    assert (
        apis["oversight_exports"].endpoint.credentials.token
        == "made-up OVERSIGHT_TOKEN"
    )
    assert tables["publications"].database.properties["user"] == "made-up SOURCE_USER"
    assert reporting_db.properties["password"] == "made-up REPORTING_PASSWORD"
    assert "made-up" not in repr((apis, tables, reporting_db))


def test_rejects_unknown_config_section(tmp_path):
    (tmp_path / "connections.toml").write_text("[reporting_databse]")
    with pytest.raises(ValueError, match="reporting_databse"):
        Connections.read(str(tmp_path / "connections.toml"))
