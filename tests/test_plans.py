"""Physical plans: pruning, pushdown, no Python in batch jobs, no extra shuffles."""

import tempfile

from clickweave.plans import queries as Q
from clickweave.plans.lake_jobs import write_lake
from clickweave.sources.tables import read_lake, read_lake_range, table_path


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lake_range_reads_only_its_partitions(spark, data_root):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lake"
    write_lake(read_lake(spark, table_path(f"{data_root}/sf0.001", "lake_events")), path)
    df = read_lake_range(spark, path, "2024-02-20", "2024-02-26")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in text and "2024-02-20" in text
    assert df.count() == read_lake(spark, path).where("event_date between '2024-02-20' and '2024-02-26'").count()


def test_batch_jobs_run_without_python_workers(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (Q.sessions_with_timeout, Q.pages_per_session, Q.stream_user_sessions, Q.page_transitions,
                Q.active_users_approx, Q.duplicate_messages_report):
        text = plan(job(spark, d))
        assert "Python" not in text and "Pandas" not in text, job.__name__


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan(Q.page_views_per_minute(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<msg_value:binary>" in text
    text = plan(Q.daily_active_users(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<user_id:string,event_date:string>" in text
    assert "PushedFilters: [IsNotNull(event_date), IsNotNull(user_id)]" in text


def test_json_parse_runs_once_per_row(spark, data_root):
    text = plan(Q.page_views_per_minute(spark, f"{data_root}/sf0.001"))
    assert text.count("from_json") == 1


def test_no_cross_joins_or_python_in_batch_jobs(spark, data_root):
    from clickweave.__main__ import batch_jobs

    live = {"run_all_outputs", "ingest_events_to_lake", "stream_enriched_feed"}
    for name, job in batch_jobs().items():
        if name in live:
            continue
        text = plan(job(spark, f"{data_root}/sf0.001"))
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas"):
            assert node not in text, (name, node)
