"""The command line drives the same jobs end to end."""

import os

from shelflake.cli import build_parser, run
from shelflake.schemas import BOOKS, BOOKS_HISTORY
from shelflake.sources.tables import read_table


def test_parser_requires_paths():
    args = build_parser().parse_args(["close-day", "--day", "2026-03-10", "--books", "b", "--sales", "s",
                                      "--books-out", "o", "--history", "h", "--open-first"])
    assert args.open_first and str(args.day) == "2026-03-10"


def test_close_day_and_report_from_the_command_line(spark, small_dir, scratch):
    books = os.path.join(small_dir, "books.parquet")
    sales = os.path.join(small_dir, "sales_items.parquet")
    run(spark, build_parser().parse_args([
        "close-day", "--day", "2026-03-10", "--books", books, "--sales", sales,
        "--books-out", f"{scratch}/books", "--history", f"{scratch}/history"]))
    assert read_table(spark, f"{scratch}/books", BOOKS).count() == read_table(spark, books, BOOKS).count()
    assert read_table(spark, f"{scratch}/history", BOOKS_HISTORY).count() == \
        read_table(spark, books, BOOKS).count()
    run(spark, build_parser().parse_args([
        "report", "--day", "2026-03-10", "--sales", sales, "--books", f"{scratch}/books",
        "--history", os.path.join(small_dir, "books_history.parquet"), "--out", f"{scratch}/report"]))
    assert len(os.listdir(f"{scratch}/report/report_date=2026-03-10")) == 6
    run(spark, build_parser().parse_args(["summarize-sales", "--sales", sales, "--out", f"{scratch}/summary"]))
    run(spark, build_parser().parse_args([
        "report", "--day", "2026-03-10", "--sales", f"{scratch}/summary", "--summary", "--books", f"{scratch}/books",
        "--history", os.path.join(small_dir, "books_history.parquet"), "--out", f"{scratch}/report2"]))
    for sheet in ("total_sales_today", "top_3_books_today", "top_authors_7_days", "sales_over_time"):
        a = spark.read.parquet(f"{scratch}/report/report_date=2026-03-10/{sheet}")
        b = spark.read.parquet(f"{scratch}/report2/report_date=2026-03-10/{sheet}")
        assert a.count() == b.count()


def test_bronze_and_silver_streams_from_the_command_line(spark, odd_dir, scratch):
    landing = f"{scratch}/landing"
    read_table(spark, os.path.join(odd_dir, "event_messages.parquet")).write.parquet(landing)
    run(spark, build_parser().parse_args([
        "bronze", "--messages", landing, "--table", f"{scratch}/bronze", "--checkpoint", f"{scratch}/ck/bronze",
        "--quarantine", f"{scratch}/quarantine", "--available-now"]))
    run(spark, build_parser().parse_args([
        "silver", "--bronze", f"{scratch}/bronze", "--sales", f"{scratch}/sales", "--returns",
        f"{scratch}/returns", "--checkpoints", f"{scratch}/ck", "--available-now"]))
    assert spark.read.parquet(f"{scratch}/bronze").count() == spark.read.parquet(landing).count()
    assert spark.read.parquet(f"{scratch}/sales").count() > 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() > 0
    run(spark, build_parser().parse_args([
        "summary-stream", "--sales", f"{scratch}/sales", "--summary", f"{scratch}/summary",
        "--checkpoint", f"{scratch}/ck/summary", "--available-now"]))
    summary_lines = spark.read.parquet(f"{scratch}/summary").agg({"lines": "sum"}).first()[0]
    assert summary_lines == spark.read.parquet(f"{scratch}/sales").count()


def test_batch_commands_from_the_command_line(spark, odd_dir, scratch):
    def t(name):
        return os.path.join(odd_dir, f"{name}.parquet")

    commands = [
        ["backfill-bronze", "--messages", t("event_messages"), "--table", f"{scratch}/bronze"],
        ["backfill-silver", "--bronze", t("store_events"), "--root", f"{scratch}/silver"],
        ["catalog-load", "--day", "2026-03-28", "--books", t("books"), "--lists", t("bestseller_lists"),
         "--books-out", f"{scratch}/books_loaded"],
        ["replay", "--start", "2026-03-01", "--end", "2026-03-05", "--books", t("books"), "--sales",
         t("sales_items"), "--history", f"{scratch}/history", "--books-out", f"{scratch}/books_replayed",
         "--chunk-days", "2"],
        ["export-csv", "--books", t("books"), "--history", t("books_history"), "--out", f"{scratch}/csv"],
        ["import-csv", "--csv", f"{scratch}/csv", "--out", f"{scratch}/imported"],
        ["replicate", "--store-events", t("store_events"), "--sales", t("sales_items"), "--returns",
         t("returns_items"), "--books", t("books"), "--history", t("books_history"), "--out", f"{scratch}/copy"],
    ]
    for argv in commands:
        run(spark, build_parser().parse_args(argv))
    books = read_table(spark, t("books"), BOOKS)
    assert read_table(spark, f"{scratch}/imported/books", BOOKS).exceptAll(books).count() == 0
    assert read_table(spark, f"{scratch}/books_replayed", BOOKS).count() == books.count()
    assert read_table(spark, f"{scratch}/history", BOOKS_HISTORY).count() == books.count() * 5
    assert read_table(spark, f"{scratch}/books_loaded", BOOKS).count() >= books.count()
    assert spark.read.parquet(f"{scratch}/bronze").count() == spark.read.parquet(t("event_messages")).count()
    assert sorted(os.listdir(f"{scratch}/copy")) == ["books", "books_history", "returns_items", "sales_items",
                                                     "store_events"]
