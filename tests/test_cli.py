"""Tests that the CLI passes typed options to jobs."""

from datetime import date

import pytest

from tallyworks.catalog import discover_jobs
from tallyworks.cli import build_parser
from tallyworks.sources.tables import Table


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_options_are_parsed_to_job_parameter_types():
    def parse(command):
        return build_parser().parse_args(command.split())

    statement_args = parse(
        "single_contract_statement in --merchant-id 7 --report-date 2021-02-03"
    )
    assert (statement_args.merchant_id, statement_args.report_date) == (
        7,
        date(2021, 2, 3),
    )
    run_args = parse(
        "epidemic_reports_run in --output-dir out --no-resume --delta-locations a b"
    )
    assert (run_args.resume, run_args.delta_locations) == (False, ["a", "b"])


def test_job_that_writes_output_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["clean_property_sales", "in"])
    assert "--output-dir" in capsys.readouterr().err
