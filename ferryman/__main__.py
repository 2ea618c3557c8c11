"""Command line: run one job over a folder of tables.

    python -m ferryman migrate-and-validate --tables /data/tables --out /data/run-2027-01-09
    python -m ferryman migrate --tables /data/tables --out /data/run --sort
    python -m ferryman migrate --tables /data/tables --customers-csv /data/export --settings run.json --out /data/run
    python -m ferryman validate --tables /data/tables --out /data/report
    python -m ferryman events --tables /data/tables --out /data/events --once
    python -m ferryman events --kafka-servers broker:9092 --topic order-events --out /data/events
    python -m ferryman publish --tables /data/tables --out /data/messages

``migrate-and-validate`` exits with status 1 when a rule fails, after everything is
written, so a scheduler marks the run failed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ferryman.plans import migration, validation
from ferryman.plans.settings import Settings
from ferryman.sources.files import read_csv_raw
from ferryman.sources.tables import CUSTOMERS, ORDERS, TARGET, read_table
from ferryman.streaming import events


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ferryman")
    parser.add_argument("job", choices=["migrate", "validate", "migrate-and-validate", "events",
                                        "publish"])
    parser.add_argument("--tables", help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's output")
    parser.add_argument("--customers-csv", help="header CSV file or folder to read the customers from, in place of the table")
    parser.add_argument("--settings", help="JSON file with settings of the run: maps, threshold, data policies and judge")
    parser.add_argument("--sort", action="store_true", help="sort the wide table output")
    parser.add_argument("--cluster", type=int, default=None,
                        help="hash-partition the wide table by customer into N files")
    parser.add_argument("--kafka-servers", help="Kafka bootstrap servers for events/publish")
    parser.add_argument("--topic", help="Kafka topic for events/publish")
    parser.add_argument("--once", action="store_true",
                        help="events: process what is available now and stop")
    args = parser.parse_args(argv)
    needs_tables = not (args.job == "events" and args.kafka_servers)
    if needs_tables and not args.tables:
        parser.error("--tables is required")

    spark = SparkSession.builder.appName(f"ferryman-{args.job}").getOrCreate()
    if args.job == "events":
        if args.kafka_servers:
            stream = events.read_kafka_events(spark, args.kafka_servers, args.topic)
        else:
            stream = events.read_event_stream(spark, f"{args.tables.rstrip('/')}/order_events.parque[t]")
        for query in events.start_event_jobs(stream, args.out, available_now=args.once).values():
            query.awaitTermination()
        return 0
    settings = Settings.from_file(args.settings) if args.settings else Settings()
    customers = (read_csv_raw(spark, args.customers_csv, null_text="").replace("", None) if args.customers_csv
                 else read_table(spark, args.tables, CUSTOMERS))
    orders = read_table(spark, args.tables, ORDERS)
    if args.job == "publish":
        events.write_messages(events.publish_order_events(orders), path=args.out,
                              kafka_servers=args.kafka_servers, topic=args.topic)
    elif args.job == "migrate":
        migration.run_migration(customers, orders, args.out, args.sort, args.cluster, settings)
    elif args.job == "validate":
        validation.validate(customers, orders, read_table(spark, args.tables, TARGET), args.out, settings)
    else:
        try:
            validation.run_migrate_and_validate(customers, orders, args.out, settings)
        except validation.ValidationFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
