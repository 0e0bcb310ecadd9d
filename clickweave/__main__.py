"""Command line: run a batch job, backfill the lake, or start the live outputs.

    python -m clickweave list
    python -m clickweave run sessions_with_timeout --data /data/clickstream --out /out/sessions
    python -m clickweave backfill --data /data/clickstream --lake /data/lake
    python -m clickweave stream --kafka broker:9092 --root /shared/clickstream --trigger-seconds 10
    python -m clickweave stream --files /data/topic-archive --root /shared/clickstream

The same module works as a ``spark-submit`` entry script.
"""

from __future__ import annotations

import argparse
import inspect

from clickweave.config import build_session


def batch_jobs() -> dict:
    """Every job of the form ``job(spark, data_dir) -> DataFrame``."""
    from clickweave.plans import lake_jobs, queries, table_jobs

    found = {}
    for module in (queries, lake_jobs, table_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickweave")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list batch jobs")
    run = sub.add_parser("run", help="run one batch job and write its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet")
    back = sub.add_parser("backfill", help="parse all messages into the lake, replacing the dates they cover")
    back.add_argument("--data", required=True)
    back.add_argument("--lake", required=True)
    live = sub.add_parser("stream", help="start the lake, feed, page-view, active-user and session outputs")
    src = live.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers of the activity topic")
    src.add_argument("--files", help="folder of delivered-message Parquet files")
    live.add_argument("--topic", default="user_activity")
    live.add_argument("--feed-topic", default="enriched_activity")
    live.add_argument("--root", required=True, help="shared folder for tables, lake and checkpoints")
    live.add_argument("--trigger-seconds", type=int, default=10)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(batch_jobs()):
            print(name)
        return
    spark = build_session()
    if args.command == "run":
        batch_jobs()[args.job](spark, args.data).write.mode("overwrite").format(args.format).save(args.out)
    elif args.command == "backfill":
        from clickweave.plans.lake_jobs import backfill_lake
        from clickweave.sources.tables import read_messages

        backfill_lake(read_messages(spark, args.data), args.lake)
    elif args.command == "stream":
        from clickweave.sources.streams import read_kafka_stream, read_message_files_stream
        from clickweave.streaming import jobs

        messages = (read_kafka_stream(spark, args.kafka, args.topic) if args.kafka
                    else read_message_files_stream(spark, args.files))
        jobs.start_all(messages, args.root, feed_servers=args.kafka, feed_topic=args.feed_topic,
                       trigger={"processingTime": f"{args.trigger_seconds} seconds"})
        spark.streams.awaitAnyTermination()


if __name__ == "__main__":
    main()
