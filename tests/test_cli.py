"""Tests for the command-line interface."""

import pytest

from cohortlab import cli
from cohortlab.catalog import JOBS
from tests.checks import collect_sorted


def test_list_and_describe_cover_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    for name in JOBS:
        cli.main(["describe", name])
    assert '  pre=["2025-04-14", "2025-04-20"]' in capsys.readouterr().out


def test_run_applies_options_and_saves_result(spark, warehouse, out_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    rows = [{"day": day, "spread_plan_fee": 2} for day in ("2025-01-01", "2025-01-02")]
    data_dir = warehouse(earnings_daily=rows)
    cli.main(
        ["run", "plan_fee_report", data_dir, "start=2025-01-02", "--save", str(out_dir)]
    )
    assert collect_sorted(spark.read.parquet(str(out_dir))) == [(1, 2)]


def test_run_rejects_unknown_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "plan_fee_report", "anywhere", "colour=red"])
    assert "has no option colour" in capsys.readouterr().err
