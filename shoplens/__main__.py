"""Command line: choose a role and run it.

Roles:
  job NAME DATA_DIR       run one job over a folder of tables and show its result
  train DATA_DIR          ratings -> ALS -> training error -> saved model
  producer FILE           publish every line of a text file to the events topic
  consumer                log every topic record from the earliest offset, then stop
  ingest                  land the topic as an event table and a quarantine, then stop
"""

from __future__ import annotations

import argparse
import logging
import sys

from shoplens.plans import activity, calendar, categories, enrichment, funnel, properties
from shoplens.plans import purchases, recommendations, session_views, streams, visitors
from shoplens.session import build_session
from shoplens.sources.files import read_lines
from shoplens.streaming import jobs
from shoplens.streaming.transport import (
    DEFAULT_TOPIC,
    FILES,
    KAFKA,
    Transport,
    publish_lines,
    subscribe,
)

JOB_MODULES = (activity, calendar, categories, enrichment, funnel, properties, purchases,
               recommendations, session_views, streams, visitors)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def _transport(args) -> Transport:
    if args.kafka:
        return Transport(KAFKA, args.kafka)
    if args.topic_dir:
        return Transport(FILES, args.topic_dir)
    raise SystemExit("give --kafka SERVERS or --topic-dir FOLDER")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    roles = parser.add_subparsers(dest="role", required=True)

    job = roles.add_parser("job")
    job.add_argument("name")
    job.add_argument("data_dir")
    job.add_argument("--rows", type=int, default=20)

    train = roles.add_parser("train")
    train.add_argument("data_dir")
    train.add_argument("--model-path", default=None)

    for role in ("producer", "consumer", "ingest"):
        p = roles.add_parser(role)
        p.add_argument("--kafka", default=None, help="bootstrap servers")
        p.add_argument("--topic-dir", default=None, help="folder of topic record files")
        p.add_argument("--topic", default=DEFAULT_TOPIC)
        if role == "producer":
            p.add_argument("file")
        else:
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--max-per-trigger", type=int, default=None,
                           help="most offsets (Kafka) or files (folder) in one micro-batch")
        if role == "consumer":
            p.add_argument("--log", required=True, help="table the record log is appended to")
        if role == "ingest":
            p.add_argument("--table", required=True)
            p.add_argument("--quarantine", required=True)

    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session(master=args.master)

    if args.role == "job":
        _job(args.name)(spark, args.data_dir).show(args.rows, truncate=False)
    elif args.role == "train":
        recommendations.train_rating_model(spark, args.data_dir, args.model_path).show()
    elif args.role == "producer":
        publish_lines(read_lines(spark, args.file), _transport(args), args.topic)
    elif args.role == "consumer":
        jobs.record_log(subscribe(spark, _transport(args), args.topic, args.max_per_trigger),
                        args.log, args.checkpoint)
    elif args.role == "ingest":
        jobs.ingest_events(subscribe(spark, _transport(args), args.topic, args.max_per_trigger),
                           args.table, args.quarantine, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
