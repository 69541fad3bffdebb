"""Command line for running the jobs with ``spark-submit``.

Package the library (``zip -r shelflake.zip shelflake``) and submit this file::

    spark-submit --py-files shelflake.zip shelflake/cli.py bronze --kafka broker:9092 \
        --table s3a://lake/bronze --checkpoint s3a://lake/_checkpoints/bronze
    spark-submit --py-files shelflake.zip shelflake/cli.py silver --bronze s3a://lake/bronze \
        --sales s3a://lake/silver/sales_items --returns s3a://lake/silver/returns_items \
        --checkpoints s3a://lake/_checkpoints
    spark-submit --py-files shelflake.zip shelflake/cli.py close-day --day 2026-03-10 \
        --books s3a://lake/books/2026-03-09 --sales s3a://lake/silver/sales_items \
        --books-out s3a://lake/books/2026-03-10 --history s3a://lake/books_history --open-first
    spark-submit --py-files shelflake.zip shelflake/cli.py report --day 2026-03-10 \
        --sales ... --books ... --history ... --out s3a://lake/reports

Kafka needs the ``spark-sql-kafka`` package on the classpath (``--packages``).
"""

from __future__ import annotations

import argparse
from datetime import date

from pyspark.sql import SparkSession

from shelflake.schemas import BOOKS, BOOKS_HISTORY, EVENT_MESSAGES, SILVER_LINES, STORE_EVENTS
from shelflake.session import prepare_session


def _day(text: str) -> date:
    return date.fromisoformat(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelflake", description="Bookstore lakehouse jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("bronze", help="stream topic messages into Bronze")
    p.add_argument("--kafka", help="bootstrap servers; omit to read landed message files")
    p.add_argument("--topic", default="store_events")
    p.add_argument("--messages", help="folder of landed messages (Kafka source layout)")
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--quarantine", help="also stream unusable messages to this table")
    p.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    p = sub.add_parser("silver", help="stream Bronze into Silver sales and returns")
    p.add_argument("--bronze", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--returns", required=True)
    p.add_argument("--checkpoints", required=True)
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("summary-stream", help="keep the daily sales summary current from Silver sales")
    p.add_argument("--sales", required=True)
    p.add_argument("--summary", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--available-now", action="store_true")

    p = sub.add_parser("backfill-bronze", help="rebuild Bronze from a message table")
    p.add_argument("--messages", required=True)
    p.add_argument("--table", required=True)

    p = sub.add_parser("backfill-silver", help="rebuild Silver sales and returns from Bronze")
    p.add_argument("--bronze", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("catalog-load", help="upsert bestseller lists into the catalog")
    p.add_argument("--day", type=_day, required=True)
    p.add_argument("--books", required=True)
    p.add_argument("--lists", required=True)
    p.add_argument("--lists-format", default="parquet", choices=["parquet", "json"])
    p.add_argument("--books-out", required=True)

    p = sub.add_parser("close-day", help="close a business day on the catalog")
    p.add_argument("--day", type=_day, required=True)
    p.add_argument("--books", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--books-out", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--open-first", action="store_true", help="apply the opening decay first (whole day)")
    p.add_argument("--summary", action="store_true", help="--sales names the daily sales summary")
    p.add_argument("--bronze", help="with --sales-checkpoint: first refine what Bronze holds into --sales")
    p.add_argument("--sales-checkpoint", help="checkpoint of the Silver sales stream, which must not run meanwhile")

    p = sub.add_parser("replay", help="replay the popularity cycle over a date range")
    p.add_argument("--start", type=_day, required=True)
    p.add_argument("--end", type=_day, required=True)
    p.add_argument("--books", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--books-out", required=True)
    p.add_argument("--chunk-days", type=int, default=31)

    p = sub.add_parser("summarize-sales", help="refresh the daily sales summary (Gold)")
    p.add_argument("--sales", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--day", type=_day, action="append", help="only these dates (repeatable)")

    p = sub.add_parser("report", help="build and save the end-of-day report")
    p.add_argument("--day", type=_day, required=True)
    p.add_argument("--sales", required=True, help="Silver sales lines, or the sales summary with --summary")
    p.add_argument("--summary", action="store_true", help="--sales names the daily sales summary")
    p.add_argument("--books", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("export-csv", help="export the catalog and its history as CSV")
    p.add_argument("--books", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("import-csv", help="load CSV exports back into typed tables")
    p.add_argument("--csv", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("replicate", help="copy the event tables and the catalog elsewhere")
    p.add_argument("--store-events", required=True)
    p.add_argument("--sales", required=True)
    p.add_argument("--returns", required=True)
    p.add_argument("--books", required=True)
    p.add_argument("--history", required=True)
    p.add_argument("--out", required=True)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one parsed command."""
    from shelflake.plans import catalog, ingest, report
    from shelflake.sources import csv as csv_io
    from shelflake.sources.bestsellers import read_bestseller_lists
    from shelflake.sources.replication import replicate_tables
    from shelflake.sources.tables import read_table, write_snapshot
    from shelflake.streaming import ingest as streams

    prepare_session(spark)
    drain = {"availableNow": True} if getattr(args, "available_now", False) else None
    if args.command == "bronze":
        if args.kafka:
            raw = streams.read_event_stream(spark, "kafka", topic=args.topic,
                                            options={"kafka.bootstrap.servers": args.kafka})
        else:
            raw = streams.read_event_stream(spark, "files", path=args.messages)
        queries = [streams.run_bronze(raw, args.table, args.checkpoint, drain)]
        if args.quarantine:
            queries.append(streams.run_quarantine(raw, args.quarantine, args.checkpoint.rstrip("/") + "_quarantine",
                                                  drain))
        streams.drain(queries)
    elif args.command == "silver":
        root = args.checkpoints.rstrip("/")
        streams.drain([
            streams.run_silver_sales(spark, args.bronze, args.sales, f"{root}/sales", drain),
            streams.run_silver_returns(spark, args.bronze, args.returns, f"{root}/returns", drain),
        ])
    elif args.command == "summary-stream":
        streams.drain(streams.run_sales_summary(spark, args.sales, args.summary, args.checkpoint, drain))
    elif args.command == "backfill-bronze":
        ingest.backfill_bronze(read_table(spark, args.messages, EVENT_MESSAGES), args.table)
    elif args.command == "backfill-silver":
        ingest.backfill_silver(read_table(spark, args.bronze, STORE_EVENTS), args.root)
    elif args.command == "catalog-load":
        books = read_table(spark, args.books, BOOKS)
        lists = read_bestseller_lists(spark, args.lists, args.lists_format)
        write_snapshot(catalog.load_catalog(books, lists, args.day), args.books_out)
    elif args.command == "close-day":
        catalog.close_business_day(spark, args.books, args.sales, args.day, args.books_out, args.history,
                                   open_first=args.open_first, from_summary=args.summary,
                                   bronze_path=args.bronze, sales_checkpoint=args.sales_checkpoint)
    elif args.command == "replay":
        catalog.replay_days(spark, read_table(spark, args.books, BOOKS), read_table(spark, args.sales, SILVER_LINES),
                            args.start, args.end, args.history, args.books_out, args.chunk_days)
    elif args.command == "summarize-sales":
        report.write_sales_summary(read_table(spark, args.sales, SILVER_LINES), args.out, args.day)
    elif args.command == "report":
        sales_df = (report.read_sales_summary(spark, args.sales) if args.summary
                    else read_table(spark, args.sales, SILVER_LINES))
        sheets = report.daily_report(sales_df, read_table(spark, args.books, BOOKS),
                                     read_table(spark, args.history, BOOKS_HISTORY), args.day,
                                     share_movers=True)
        report.write_report(spark, sheets, args.out, args.day).show(truncate=False)
    elif args.command == "export-csv":
        csv_io.export_csv(read_table(spark, args.books, BOOKS), f"{args.out.rstrip('/')}/books")
        csv_io.export_csv(read_table(spark, args.history, BOOKS_HISTORY), f"{args.out.rstrip('/')}/books_history")
    elif args.command == "import-csv":
        catalog.import_catalog_csv(spark, args.csv, args.out)
    elif args.command == "replicate":
        tables = {
            "store_events": (read_table(spark, args.store_events, STORE_EVENTS), "business_date"),
            "sales_items": (read_table(spark, args.sales, SILVER_LINES), "business_date"),
            "returns_items": (read_table(spark, args.returns, SILVER_LINES), "business_date"),
            "books": (read_table(spark, args.books, BOOKS), None),
            "books_history": (read_table(spark, args.history, BOOKS_HISTORY), None),
        }
        replicate_tables(spark, tables, args.out).show(truncate=False)
    else:
        raise ValueError(f"unknown command {args.command}")


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"shelflake-{args.command}").getOrCreate()
    run(spark, args)


if __name__ == "__main__":
    main()
