"""The command-line runner lists the jobs and writes a job's result."""

from conftest import data_root
from stockyard.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "inventory_listing" in listed and len(listed) == len(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, scratch):
    out = f"{scratch}/listing"
    assert main(["classify_stock", "--tables", f"{data_root()}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).count() == 20
