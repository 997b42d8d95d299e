"""Tests for the command-line interface."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.cli import build_parser, main
from ledgerflow.plans.catalog import JOBS
from ledgerflow.sources.store import TableStore
from tests.support import assert_same_rows, collect_tuples, write_tables


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_billing_job_accepts_due_date(spark, tmp_path, capsys):
    invoice_lines = [
        (n, 1, "Domain", 1, "a.test", Decimal(n), f"{n}/2/2020") for n in (1, 2)
    ]
    domains = [(1, 1, "Register", None, "a.test", "Active")]
    tables = {"stg_invoice": invoice_lines, "stg_domain": domains, "stg_hosting": []}
    path_args = [
        "--input",
        write_tables(tmp_path, tables),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(["billing_report_run", *path_args, "--due-date", "2020-02-02", "--strict"])
        == 0
    )
    assert "Register" in capsys.readouterr().out
    report = TableStore(spark, tmp_path / "out").read("revenue_report")
    assert collect_tuples(report) == [(dt.date(2020, 2, 2), "Register", 2, 1, 1)]


def test_report_is_saved_under_job_name(spark, awkward_dir, tmp_path):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    assert (
        main(["rates_in_period", *path_args, "--year", "2020", "--month", "all"]) == 0
    )
    expected = JOBS["rates_in_period"](spark, awkward_dir, 2020, None)
    assert_same_rows(TableStore(spark, tmp_path).read("rates_in_period"), expected)


def test_strict_load_exits_with_error_on_constraint_violation(
    spark, awkward_dir, tmp_path, capsys
):
    path_args = ["--input", awkward_dir, "--output", str(tmp_path)]
    assert main(["invoice_table_build", *path_args, "--strict"]) == 1
    assert "invoice breaks its constraints" in capsys.readouterr().err


def test_write_job_requires_output_dir():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["rate_table_build", "--input", "somewhere"])
