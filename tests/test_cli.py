"""The command line lists jobs, runs one to Parquet, and fails a check run with failures."""

from starforge.__main__ import job_names, main


def test_list(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names() and "revenue_trend" in printed


def test_run_writes_output(spark, sf0001, tmp_path):
    out = tmp_path / "first_purchase"
    assert main(["run", "first_purchase", sf0001, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0


def test_check_reports_failures(spark, sf0001):
    # The sample extracts repeat keys, so the declared uniqueness checks fail.
    assert main(["check", sf0001, "--rows", "1"]) == 1
