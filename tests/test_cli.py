"""The command-line runner writes a job's rows and lists the jobs."""

import pytest

from roadedits.__main__ import job_names, main
from roadedits.plans import jobs

from helpers import rows_of


def test_jobs_are_listed(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.split()
    assert "refresh" in out and "report_days" in out and "roads_speed" in out
    assert set(job_names()) <= set(out)


def test_runner_writes_the_job_result(spark, data_dir, tmp_folder):
    folder = f"{data_dir}/sf0.001"
    assert main(["crossing_inventory", folder, f"{tmp_folder}/out"]) == 0
    written = spark.read.parquet(f"{tmp_folder}/out")
    assert rows_of(written) == rows_of(jobs.crossing_inventory(spark, folder))


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_job", "in", "out"])


def test_runner_refresh_writes_five_reports(spark, data_dir, tmp_folder):
    folder = f"{data_dir}/sf0.001"
    assert main(["refresh", folder, f"{tmp_folder}/reports", "--checkpoint-dir", f"{tmp_folder}/ck"]) == 0
    days = spark.read.parquet(f"{tmp_folder}/reports/report_days")
    assert rows_of(days) == rows_of(jobs.report_days(spark, folder))
