"""Invariants between tables and operators."""

from pyspark.sql import functions as F

from shelflake.operators import audit
from shelflake.operators.events import silver_both
from shelflake.sources.tables import read_named


def test_silver_rows_equal_basket_sizes(spark, small_dir, odd_dir):
    for tables_dir in (small_dir, odd_dir):
        bronze = read_named(spark, tables_dir, "store_events")
        lines = silver_both(bronze)
        for kind, event in (("sale", "purchase"), ("return", "return")):
            expected = (bronze.where(F.col("event_type") == event)
                        .agg(F.sum(F.greatest(F.coalesce(F.size("items"), F.lit(1)), F.lit(1)))).first()[0])
            assert lines.where(F.col("line_kind") == kind).count() == (expected or 0)


def test_per_file_counts_add_up_to_the_table(spark, small_dir, scratch):
    bronze = read_named(spark, small_dir, "store_events")
    bronze.repartition(5).write.partitionBy("business_date").parquet(f"{scratch}/bronze")
    table = spark.read.parquet(f"{scratch}/bronze")
    files = audit.file_row_counts(table).collect()
    shape = audit.table_shape("store_events", table).first()
    assert len(files) > 5
    assert sum(r["rows"] for r in files) == shape["n_rows"] == bronze.count()
    assert {r["total_rows"] for r in files} == {shape["n_rows"]}


def test_table_shape_counts_null_rows_and_columns(spark):
    df = spark.createDataFrame([(None, None), (None, None), (1, "a")], "a int, b string")
    row = audit.table_shape("t", df).first()
    assert (row["table"], row["n_rows"], row["n_columns"]) == ("t", 3, 2)


def test_per_file_counts_of_one_date(spark, small_dir, scratch):
    import datetime as dt
    bronze = read_named(spark, small_dir, "store_events")
    bronze.write.partitionBy("business_date").parquet(f"{scratch}/bronze")
    table = spark.read.parquet(f"{scratch}/bronze")
    files = audit.file_row_counts(table, dt.date(2026, 3, 10)).collect()
    assert files and all("business_date=2026-03-10" in r["file"] for r in files)
    assert sum(r["rows"] for r in files) == bronze.where("business_date = DATE'2026-03-10'").count()
