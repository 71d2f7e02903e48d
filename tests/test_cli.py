"""End-to-end CLI tests, from CSV ingestion to reports."""

from pathlib import Path

import pytest

from rentfold import queries
from rentfold.cli import main
from tests.support.results import collect_rows
from tests.support.small_portfolio import FEBRUARY, JANUARY, RAW_TABLES
from tests.support.tables import write_csv_extracts, write_tables

MONTHS_ARGS = ["--months", "2026-01..2026-02"]


@pytest.fixture(scope="module")
def out(spark, tmp_path_factory):
    """Run an initial monthly close and return the `--out` arguments for its output directory."""
    base_dir = tmp_path_factory.mktemp("close")
    out_args = ["--out", str(base_dir / "out")]
    assert (
        main(
            [
                "close",
                "--raw",
                write_csv_extracts(base_dir / "raw", RAW_TABLES),
                *out_args,
                *MONTHS_ARGS,
            ]
        )
        == 0
    )
    return out_args


def test_initial_close_writes_outputs_and_passes_verification(out, capsys):
    assert main(["verify", *out, *MONTHS_ARGS]) == 0
    assert "matching=6" in capsys.readouterr().out
    output_names = {path.name for path in Path(out[1]).iterdir()}
    assert output_names >= {
        "manifest",
        "staging",
        "quarantine",
        "quality_report.json",
        "curated",
        "mart",
        "exports",
    }


def test_sql_command_can_query_dashboard_view(spark, out, tmp_path):
    statement = (
        "select month, earned_monthly_rent_usd, occupancy_rate from portfolio_dashboard"
    )
    assert main(["sql", statement, *out, "--save", str(tmp_path / "result")]) == 0
    assert sorted(collect_rows(spark.read.parquet(str(tmp_path / "result")))) == [
        (JANUARY, 900, 0.5),
        (FEBRUARY, 400, 0.5),
    ]


def test_export_and_publish_print_their_results(out, tmp_path, capsys):
    assert main(["export", *out, *MONTHS_ARGS]) == 0
    assert (
        main(
            [
                "publish",
                *out,
                "--lake",
                str(tmp_path),
                "--table",
                "from_the_command_line",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "check-lake",
                *out,
                *MONTHS_ARGS,
                "--lake",
                str(tmp_path),
                "--table",
                "in_another_catalog",
            ]
        )
        == 0
    )
    assert main(["check-lake", *out, "--table", "from_the_command_line"]) == 1
    assert main(["unused", *out]) == 0
    stdout = capsys.readouterr().out
    assert "query_5" in stdout and "340.00" in stdout


def test_run_command_executes_named_query_for_given_months(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", RAW_TABLES)
    result_path = str(tmp_path / "result")
    assert (
        main(
            [
                "run",
                "unit_month_snapshot",
                "--data",
                data_dir,
                "--months",
                "2025-12",
                "--save",
                result_path,
            ]
        )
        == 0
    )
    assert dict(
        collect_rows(spark.read.parquet(result_path), "unit_id", "lease_id")
    ) == {"01-a": "L1", "01-b": None}


def test_errors_print_message_and_return_exit_code_one(spark, tmp_path, capsys):
    missing_dir = str(tmp_path / "nowhere")
    assert main(["ingest", "--raw", str(tmp_path / "raw"), "--out", missing_dir]) == 1
    assert main(["export", "--out", missing_dir]) == 1
    assert main(["run", "kpi_trends", "--data", missing_dir, *MONTHS_ARGS]) == 1
    stderr = capsys.readouterr().err
    assert "units.csv: source file not found" in stderr
    assert "No mart has been loaded" in stderr
    assert "kpi_trends takes no period" in stderr


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(queries.QUERIES)
