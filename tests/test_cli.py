"""The command line lists and runs batch jobs."""

import tempfile

from clickweave.__main__ import batch_jobs, main


def test_lists_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert {"sessions_with_timeout", "page_views_per_minute", "ingest_events_to_lake"} <= set(names)
    assert set(names) == set(batch_jobs())


def test_runs_a_job(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dau"
    main(["run", "daily_active_users", "--data", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() > 0
