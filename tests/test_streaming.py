"""The streams equal the batch refinement, across restarts and any split of the input."""

import os

from pyspark.sql import functions as F

from shelflake.operators.events import BRONZE_COLUMNS, bronze_events, silver_both
from shelflake.plans.ingest import backfill_bronze, backfill_silver, read_silver, silver_table_path
from shelflake.schemas import  STORE_EVENTS
from shelflake.sources.tables import read_named, read_table

DRAIN = {"availableNow": True}


def _land(messages, folder, parts):
    """Split the messages into ``parts`` files under ``folder``, one write per part."""
    chunks = messages.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    for i in range(parts):
        (chunks.where(F.col("_part") == i).drop("_part").coalesce(1)
         .write.mode("append").parquet(folder))


def _no_ingest(df):
    return df.drop("ingest_ts")


def test_bronze_backfill_replaces_only_its_dates_and_reruns_cleanly(spark, small_dir, scratch):
    messages = read_named(spark, small_dir, "event_messages")
    target = f"{scratch}/store_events"
    # An unrelated partition already in the table must survive.
    other = bronze_events(messages).where(F.col("business_date") == "2026-03-05") \
        .withColumn("business_date", F.lit("2030-01-01").cast("date"))
    other.write.partitionBy("business_date").parquet(target)
    kept = other.count()

    backfill_bronze(messages, target)
    backfill_bronze(messages, target)
    table = read_table(spark, target, STORE_EVENTS)
    assert table.count() == messages.count() + kept
    assert table.where("business_date IS NULL").count() == \
        bronze_events(messages).where("business_date IS NULL").count()
    assert _no_ingest(table.where("business_date <> DATE'2030-01-01' OR business_date IS NULL")
                      .select(*BRONZE_COLUMNS)).exceptAll(_no_ingest(bronze_events(messages))).count() == 0


def test_silver_backfill_twice_leaves_the_same_rows(spark, small_dir, scratch):
    bronze = read_named(spark, small_dir, "store_events")
    root = f"{scratch}/silver"
    backfill_silver(bronze, root)
    backfill_silver(bronze, root)
    assert os.path.isdir(silver_table_path(root, "sale")) and os.path.isdir(silver_table_path(root, "return"))
    expected = silver_both(bronze)
    for kind in ("sale", "return"):
        got = read_silver(spark, root, kind)
        want = expected.where(F.col("line_kind") == kind).drop("line_kind")
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0
