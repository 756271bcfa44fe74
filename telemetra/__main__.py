"""Run the pipeline's jobs from the command line.

    python -m telemetra archive        --brokers HOST:9092 --topic T --output PATH --checkpoint PATH
    python -m telemetra minute-stats   --brokers HOST:9092 --topic T --output PATH --checkpoint PATH
    python -m telemetra percentile-report --archive PATH --report PATH [--threshold 200]
    python -m telemetra check-columns  --table PATH --rules PATH
    python -m telemetra publish        --archive PATH --brokers HOST:9092 --topic T

Streaming jobs read the topic from the latest offsets unless
``--starting-offsets`` says otherwise, trigger every 60 seconds unless
``--trigger`` says otherwise, and run until stopped. Set ``--s3-endpoint`` (and
credentials in ``AWS_ACCESS_KEY_ID`` / ``AWS_SECRET_ACCESS_KEY``) for s3a paths.
"""

from __future__ import annotations

import argparse
import os

from telemetra import session as sess
from telemetra.sources.object_store import s3a_settings


def _session(args: argparse.Namespace, name: str):
    conf = {}
    if args.s3_endpoint or os.environ.get("AWS_ACCESS_KEY_ID"):
        conf = s3a_settings(os.environ.get("AWS_ACCESS_KEY_ID"),
                            os.environ.get("AWS_SECRET_ACCESS_KEY"), args.s3_endpoint)
    return sess.build_session(name, conf=conf)


def _stream(args: argparse.Namespace, name: str, make_writer) -> None:
    from telemetra.sources.topic import read_kafka_stream
    spark = sess.use_rocksdb_state(_session(args, name))
    records = read_kafka_stream(spark, args.brokers, args.topic, args.starting_offsets)
    query = make_writer(records, args.output, args.checkpoint, trigger=args.trigger).start()
    query.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="telemetra")
    parser.add_argument("--s3-endpoint", default=os.environ.get("ENDPOINT_URL"))
    jobs = parser.add_subparsers(dest="job", required=True)
    for job in ("archive", "minute-stats"):
        p = jobs.add_parser(job)
        p.add_argument("--brokers", required=True)
        p.add_argument("--topic", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--trigger", default="60 seconds")
        p.add_argument("--starting-offsets", default="latest")
    p = jobs.add_parser("percentile-report")
    p.add_argument("--archive", required=True)
    p.add_argument("--report", required=True)
    p.add_argument("--threshold", type=int, default=200)
    p = jobs.add_parser("check-columns")
    p.add_argument("--table", required=True)
    p.add_argument("--rules", required=True)
    p = jobs.add_parser("publish")
    p.add_argument("--archive", required=True)
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--acks", default="all")
    p.add_argument("--retries", type=int, default=3)
    p.add_argument("--no-idempotence", action="store_true")
    args = parser.parse_args(argv)

    if args.job == "archive":
        from telemetra.streaming.archive_stream import archive_writer
        _stream(args, "clean-archive", archive_writer)
    elif args.job == "minute-stats":
        from telemetra.streaming.window_stream import minute_stats_writer
        _stream(args, "minute-stats", minute_stats_writer)
    elif args.job == "percentile-report":
        from telemetra.operators.daily import trimmed_p95
        from telemetra.sources import archive
        spark = _session(args, "percentile-report")
        report = trimmed_p95(archive.read_archive(spark, args.archive), args.threshold)
        archive.write_report_csv(report, args.report)
    elif args.job == "check-columns":
        from telemetra.plans.report_jobs import check_required_columns, required_columns
        spark = _session(args, "check-columns")
        table = spark.read.parquet(args.table)
        table.printSchema()
        check_required_columns(table, required_columns(spark.read.parquet(args.rules), "minute_stats"))
        table.limit(10).show(truncate=False)
    elif args.job == "publish":
        from telemetra.functions.codec import encode_readings
        from telemetra.sources import archive, topic
        spark = _session(args, "publish")
        records = encode_readings(archive.read_archive(spark, args.archive))
        topic.publish(records, args.brokers, args.topic, args.acks, args.retries,
                      not args.no_idempotence)


if __name__ == "__main__":
    main()
