"""The command-line runner prints a job's result."""

import contextlib
import io

import pytest

from basketry import jobs


def test_cli_runs_a_job(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.main(["basket_size_summary", f"{data_dir}/sf0.001", "--show", "1"])
    assert "total_pedidos" in out.getvalue()


def test_cli_rejects_unknown_jobs(spark, data_dir):
    with pytest.raises(SystemExit):
        jobs.main(["no_such_job", f"{data_dir}/sf0.001"])
