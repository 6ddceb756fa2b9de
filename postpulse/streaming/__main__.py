"""Command line for the continuous jobs.

    python -m postpulse.streaming topic --servers HOST:9092 --topics posts.live,posts.retry \\
        --group trends --stop /conf/stop.txt --out /shared/trends --checkpoint /shared/trends/_checkpoint
    python -m postpulse.streaming logs --path /data/post-logs --stop /conf/stop.txt --out ... --checkpoint ...

The job resumes from ``--checkpoint`` after a stop; ``--available-now`` processes what has
arrived and exits.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postpulse.sources.feed import read_topic_stream
from postpulse.sources.logs import read_log_stream
from postpulse.sources.stop import default_stop_terms, read_stop_file, stop_terms
from postpulse.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postpulse.streaming")
    parser.add_argument("source", choices=["topic", "logs"])
    parser.add_argument("--servers", help="Kafka bootstrap servers (topic source)")
    parser.add_argument("--topics", help="comma-separated topics (topic source)")
    parser.add_argument("--group", help="consumer group prefix (topic source)")
    parser.add_argument("--starting", default="latest", help="starting offsets on a first start")
    parser.add_argument("--path", help="folder of rolled log files (logs source)")
    parser.add_argument("--stop", help="stop-word file; Spark's English list when absent")
    parser.add_argument("--out", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--trigger", default=jobs.DEFAULT_TRIGGER)
    parser.add_argument("--watermark", default=jobs.DEFAULT_WATERMARK)
    parser.add_argument("--available-now", action="store_true")
    parser.add_argument("--state-partitions", type=int, default=200,
                        help="shuffle partitions of the state; fixed by the first run of a checkpoint")
    args = parser.parse_args(argv)

    spark = (
        SparkSession.builder.appName(f"postpulse-{args.source}-trends")
        .config("spark.sql.shuffle.partitions", str(args.state_partitions))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    stop = stop_terms(read_stop_file(spark, args.stop)) if args.stop else default_stop_terms(spark)
    if args.source == "topic":
        if not (args.servers and args.topics and args.group):
            parser.error("the topic source needs --servers, --topics and --group")
        records = read_topic_stream(spark, args.servers, args.topics, args.group, args.starting)
        query = jobs.start_topic_trends(records, stop, args.out, args.checkpoint, args.trigger, args.watermark,
                                        args.available_now)
    else:
        if not args.path:
            parser.error("the logs source needs --path")
        query = jobs.start_log_trends(read_log_stream(spark, args.path), stop, args.out, args.checkpoint, args.trigger,
                                      args.watermark, args.available_now)
    query.awaitTermination()


if __name__ == "__main__":
    main()
