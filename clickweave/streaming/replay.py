"""Replays a stored topic through the live outputs, a few broker days per micro-batch.

A live output sees the topic in micro-batches of about a minute, and drops a row that
is late against the watermark after the micro-batch before.  Replaying weeks of messages
a minute at a time would take thousands of micro-batches.  Here whole days of messages are
delivered at once, and the watermark of every broker minute comes from a stored table
that the stream is joined with.  Spark's own watermark moves once a delivery, so it is never
ahead of that table: it closes windows and sessions, but drops nothing more.

Every delivery is one run of the output that resumes from its checkpoint, so windows, open
sessions and the watermark are carried from run to run in Spark's own state.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import reduce
from operator import or_

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.config import WATERMARK_DELAY_SECONDS
from clickweave.operators import lateness
from clickweave.operators.parsing import parse_events

END_OF_INPUT = "end of input"
# A run costs some seconds whatever it reads; fewer days a run bound the markers that wait in one user's session state.
DAYS_PER_RUN = 4


class TopicReplay:
    """Events of a stored topic, decoded once into ``folder`` and delivered from there in order of broker days.

    ``output`` names the rows that move the watermark (see ``lateness.output_filter``).  Only they are stored and
    delivered, unless other outputs are to run over the topic too (``for_all``).
    """

    def __init__(self, messages: DataFrame, folder: str, output: str, delay_seconds: int = WATERMARK_DELAY_SECONDS,
                 for_all: bool = False):
        self.spark, self.folder = messages.sparkSession, folder
        events = lateness.assign_batches(parse_events(messages, keep=("broker_time",)), 60).drop("broker_time")
        self.schema = events.schema
        if not for_all:
            events = lateness.output_rows(events, output)
        events = events.withColumn("broker_day", F.to_date(lateness.BATCH))
        events.write.partitionBy("broker_day").parquet(f"{folder}/topic")
        self.topic = self.spark.read.schema(events.schema).parquet(f"{folder}/topic")
        self._judge_by(output, delay_seconds)

    def _judge_by(self, output: str, delay_seconds: int) -> None:
        self.output, path = output, f"{self.folder}/watermarks/{output}"
        lateness.previous_watermarks(self.topic, None, delay_seconds, output=output).write.parquet(path)
        self.watermarks = self.spark.read.parquet(path)

    def for_output(self, output: str, delay_seconds: int = WATERMARK_DELAY_SECONDS) -> TopicReplay:
        """The same topic, stored ``for_all``, and deliveries for another output, with its own watermark."""
        other = copy(self)
        other._judge_by(output, delay_seconds)
        return other

    def delivered(self) -> DataFrame:
        """All delivered events as a stream, for outputs that drop nothing."""
        return self.spark.readStream.schema(self.schema).parquet(f"{self.folder}/delivered")

    def stream(self) -> DataFrame:
        """The delivered rows that feed the output, each with the watermark it is judged by."""
        return lateness.output_rows(self.delivered(), self.output).join(self.watermarks, lateness.BATCH, "left")

    def run(self, start: Callable[[DataFrame], object], closing_event: dict[str, str] | None = None,
            restarts: int = 0, days_per_run: int = DAYS_PER_RUN) -> None:
        """Deliver all days; ``start`` starts the output on the stream and returns its query.

        An output that fails is started again from its checkpoint, up to ``restarts`` times a delivery.

        An output that writes only what is final needs ``closing_event``: after the last day,
        one event with these fields, a day later than all others, moves the watermark past
        them.  It is never final itself, so it isn't written.
        """
        days = [row.broker_day for row in self.topic.select("broker_day").distinct().orderBy("broker_day").collect()]
        for i in range(0, max(len(days), 1), days_per_run):
            delivered = reduce(or_, [F.col("broker_day").eqNullSafe(F.lit(day)) for day in days[i:i + days_per_run]], F.lit(False))
            self._deliver(self.topic.where(delivered).drop("broker_day"), start, restarts)
        if closing_event:
            self._deliver(self.closing(closing_event), start, restarts)

    def closing(self, fields: dict[str, str]) -> DataFrame:
        """One event a day later than all others, or none for an empty topic."""
        fields = {"user_id": END_OF_INPUT} | fields
        # Computed by Spark, whose times reach further than Python's.
        later = (F.max("event_time") + F.expr("INTERVAL 1 DAY")).alias("event_time")
        return self.topic.agg(later).where("event_time is not null").select(
            *[F.lit(fields.get(f.name)).cast(f.dataType).alias(f.name) if f.name != "event_time" else F.col("event_time")
              for f in self.schema])

    def deliver(self, events: DataFrame) -> None:
        events.write.mode("append").parquet(f"{self.folder}/delivered")

    def _deliver(self, events: DataFrame, start: Callable[[DataFrame], object], restarts: int) -> None:
        self.deliver(events)
        while True:
            try:
                return start(self.stream()).awaitTermination()
            except StreamingQueryException:
                if restarts == 0:
                    raise
                restarts -= 1
