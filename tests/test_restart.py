"""Streams stopped between writing and committing a micro-batch end with the same tables."""

import pytest

from clickweave.plans import queries as Q
from clickweave.plans.application import restart_all_outputs
from clickweave.streaming.sinks import StoppedOnce
from conftest import rows_of


@pytest.mark.parametrize("job", [Q.stream_page_view_counts, Q.stream_active_users, Q.stream_user_sessions])
def test_stopped_stream_ends_with_the_same_table(spark, data_root, job):
    stops = []

    class Recorded(StoppedOnce):
        def write_batch(self, batch, batch_id):
            try:
                super().write_batch(batch, batch_id)
            except InterruptedError:
                stops.append(batch_id)
                raise

    d = f"{data_root}/sf0.001"
    assert rows_of(job(spark, d, table_type=Recorded, restarts=1)) == rows_of(job(spark, d))
    assert len(stops) == 1


def test_all_outputs_resume_wherever_they_stop(spark, data_root):
    d = f"{data_root}/sf0.001"
    whole = rows_of(restart_all_outputs(spark, d, stop_at=None))
    assert rows_of(restart_all_outputs(spark, d, stop_at=0.2)) == rows_of(restart_all_outputs(spark, d, stop_at=0.7)) == whole
    found = {name: (rows, total) for name, rows, total in whole}
    events, views, sessions = Q.events(spark, d), Q.stream_page_view_counts(spark, d), Q.stream_user_sessions(spark, d)
    assert found["lake"] == found["enriched_feed"] == (events.count(), events.where("event_time is not null").count())
    assert found["page_views"] == tuple(views.selectExpr("count(*)", "sum(view_count)").first())
    assert found["sessions"] == tuple(sessions.selectExpr("count(*)", "sum(session_duration_seconds)").first())
    assert found["active_users"] == (Q.stream_active_users(spark, d).count(), None)
