"""CSV round trips, snapshots, replication, missing tables and JDBC range splits."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shelflake.schemas import BOOKS, BOOKS_COLUMNS, SILVER_LINES, STORE_EVENTS
from shelflake.sources.jdbc import isbn_boundaries, string_range_predicates
from shelflake.sources.replication import replicate_tables
from shelflake.sources.tables import read_named, read_table, write_snapshot


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_refuses_its_own_input(spark, scratch):
    books = spark.createDataFrame([("1", "T", "A", "G", 1.0, False, 1.0, 1.0, 1.0, dt.date(2026, 3, 1))], BOOKS)
    write_snapshot(books, f"{scratch}/books")
    again = read_table(spark, f"{scratch}/books", BOOKS)
    with pytest.raises(ValueError):
        write_snapshot(again, f"{scratch}/books")
    write_snapshot(again, f"{scratch}/books_next")
    assert read_table(spark, f"{scratch}/books_next", BOOKS).count() == 1


def test_missing_table_is_empty_only_when_allowed(spark, scratch):
    empty = read_table(spark, f"{scratch}/nowhere", SILVER_LINES, missing_ok=True)
    assert empty.count() == 0 and empty.schema == SILVER_LINES
    with pytest.raises(AnalysisException):
        read_table(spark, f"{scratch}/nowhere", SILVER_LINES).count()


def test_replication_copies_and_replaces(spark, odd_dir, scratch):
    tables = {"store_events": (read_named(spark, odd_dir, "store_events"), "business_date"),
              "books": (read_named(spark, odd_dir, "books"), None)}
    first = dict(map(tuple, replicate_tables(spark, tables, f"{scratch}/copy").collect()))
    second = dict(map(tuple, replicate_tables(spark, tables, f"{scratch}/copy").collect()))
    assert first == second == {"store_events": tables["store_events"][0].count(),
                               "books": tables["books"][0].count()}
    copy = read_table(spark, f"{scratch}/copy/store_events", STORE_EVENTS).select(*STORE_EVENTS.fieldNames())
    assert copy.exceptAll(tables["store_events"][0]).count() == 0
    assert tables["store_events"][0].exceptAll(copy).count() == 0
    assert any(p.name.startswith("business_date=") for p in __import__("pathlib").Path(
        f"{scratch}/copy/store_events").iterdir())


def test_jdbc_ranges_cover_every_isbn_once(spark, small_dir):
    books = read_named(spark, small_dir, "books").select("isbn").union(
        spark.createDataFrame([(None,), ("0",), ("9999999999999",), ("978'x",)], "isbn string"))
    preds = string_range_predicates("isbn", isbn_boundaries(read_named(spark, small_dir, "books"), 8))
    hits = None
    for pred in preds:
        part = books.where(pred).withColumn("_p", F.lit(pred))
        hits = part if hits is None else hits.unionByName(part)
    per_row = hits.groupBy("isbn").count()
    assert per_row.where("count <> 1").count() == 0
    assert hits.count() == books.count()
    sizes = [r["count"] for r in hits.where("isbn LIKE '97%'").groupBy("_p").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * min(sizes)
    with pytest.raises(ValueError):
        string_range_predicates("isbn", ["b", "a"])
    assert BOOKS_COLUMNS[0] == "isbn"
