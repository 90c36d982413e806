"""Test the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from starforge import cli
from starforge.plans import extract


def test_every_job_is_listed_in_help_and_readme(capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_words = set(capsys.readouterr().out.split())
    assert set(cli.get_available_jobs()) <= help_words & set(
        re.findall(r"`(\w+)`", readme)
    )


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    assert cli.main(["profile_records", str(tmp_path)], spark) == 1
    assert "property_records.parquet" in capsys.readouterr().err


def test_request_headers_are_read_from_environment(spark, monkeypatch):
    # Dummy token, not a real credential.
    headers = {"Authorization": "made-up-token"}
    calls = []

    def fake_fetch_records(requests_df, sent_headers, output_dir):
        calls.append((requests_df.count(), sent_headers, output_dir))
        return requests_df

    monkeypatch.setenv(cli.HEADERS_ENV_VAR, json.dumps(headers))
    monkeypatch.setattr(extract, "fetch_records", fake_fetch_records)
    argv = ["fetch_live_records", "https://records.example", "landing", "--pages", "3"]
    assert cli.main(argv, spark) == 0
    assert calls == [(3, headers, "landing")]
