import pytest

from riskmart import cli
from riskmart.operators import suites


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_malformed_run_date_is_rejected_during_argument_parsing():
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["monitor", "--mart", "unused", "--run-date", "2024/06/01"])
    assert exc_info.value.code == 2


def test_exit_code_reflects_data_readiness(mart, awkward_folder):
    common_args = [
        "--mart",
        mart.root,
        "--first-month",
        "2024-06-01",
        "--last-month",
        "2024-06-01",
    ]
    assert cli.main(["backfill", "--data", awkward_folder, *common_args]) == 0
    # A single month cannot contain both an application and its label.
    assert cli.main(["coverage", *common_args]) == 1


def test_exit_code_distinguishes_suite_error_from_missing_data(mart, monkeypatch):
    assert cli.main(["monitor", "--mart", mart.root]) == 0
    monkeypatch.setattr(suites, "data_quality", lambda *_: 1 / 0)
    assert cli.main(["monitor", "--mart", mart.root]) == 1


def test_query_writes_parquet_output(spark, awkward_folder, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "source_row_audit",
                "--data",
                awkward_folder,
                "--output",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 4
