"""Batch rebuilds of Bronze and Silver, and the quarantine of unusable messages.

Backfills write batch tables: they replace exactly the ``business_date``
partitions present in their output (the null date included), so a rerun on
the same input leaves the same rows. They never append into a streaming sink
folder, whose readers trust only the sink's own commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators.events import (
    BRONZE_COLUMNS, RETURN_LINE, SALE_LINE, bronze_events, silver_both, unparseable_messages as quarantine_rows,
)
from shelflake.schemas import SILVER_COLUMNS, SILVER_LINES, STORE_EVENTS
from shelflake.session import new_run_dir, prepare_session
from shelflake.sources.tables import read_named, read_table, refuse_streamed_table, write_partitions


def backfill_bronze(messages: DataFrame, target: str) -> None:
    """Rebuild Bronze from a whole message table into ``target``, replacing the dates it covers.

    A table that a stream writes is refused: its readers trust the stream's own file log.
    """
    refuse_streamed_table(messages.sparkSession, target)
    write_partitions(bronze_events(messages), target, "business_date")


def bronze_backfill(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bronze rebuilt in batch from the message table, read back from the written table."""
    prepare_session(spark)
    target = target or f"{new_run_dir(spark, 'bronze_backfill')}/store_events"
    backfill_bronze(read_named(spark, tables_dir, "event_messages"), target)
    return read_table(spark, target, STORE_EVENTS).select(*BRONZE_COLUMNS)


def silver_table_path(root: str, line_kind: str) -> str:
    """Folder of the Silver sales (``sale``) or returns (``return``) table written by ``backfill_silver``."""
    return f"{root.rstrip('/')}/line_kind={line_kind}"


def backfill_silver(bronze: DataFrame, root: str) -> None:
    """Rebuild both Silver tables from one Bronze scan.

    One write partitioned by ``line_kind`` then ``business_date`` produces the
    two tables side by side (see ``silver_table_path``); each keeps its own
    ``business_date`` partitions, and only those present in the output are
    replaced.
    """
    refuse_streamed_table(bronze.sparkSession, root)
    write_partitions(silver_both(bronze), root, ["line_kind", "business_date"])


def read_silver(spark: SparkSession, root: str, line_kind: str) -> DataFrame:
    """One Silver table written by ``backfill_silver``."""
    return read_table(spark, silver_table_path(root, line_kind), SILVER_LINES).select(*SILVER_COLUMNS)


def silver_backfill(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Silver sales and returns rebuilt from the whole Bronze table, tagged by ``line_kind``."""
    prepare_session(spark)
    root = root or f"{new_run_dir(spark, 'silver_backfill')}/silver"
    backfill_silver(read_named(spark, tables_dir, "store_events"), root)
    return (read_silver(spark, root, SALE_LINE).select(F.lit(SALE_LINE).alias("line_kind"), "*")
            .unionByName(read_silver(spark, root, RETURN_LINE)
                         .select(F.lit(RETURN_LINE).alias("line_kind"), "*")))


_SILVER_SQL = """
SELECT {lead}store_id, customer_id, business_date, event_ts,
       item.isbn AS isbn, item.title AS title, item.genre AS genre, item.quantity AS quantity,
       item.price AS unit_price, item.quantity * item.price AS line_total
FROM (SELECT store_id, customer_id, business_date, event_ts,
             unnest(CASE WHEN items IS NULL OR len(items) = 0 THEN [NULL] ELSE items END) AS item
      FROM store_events WHERE event_type = '{event}')
"""
SILVER_SALES_SQL = _SILVER_SQL.format(lead="", event="purchase")
SILVER_RETURNS_SQL = _SILVER_SQL.format(lead="", event="return")
SILVER_BACKFILL_SQL = (_SILVER_SQL.format(lead="'sale' AS line_kind, ", event="purchase") + "\nUNION ALL\n"
                       + _SILVER_SQL.format(lead="'return' AS line_kind, ", event="return"))


def unparseable_messages(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Messages with no usable event, written to a quarantine table beside Bronze and read back."""
    prepare_session(spark)
    target = target or f"{new_run_dir(spark, 'unparseable_messages')}/quarantine"
    messages = read_named(spark, tables_dir, "event_messages")
    quarantine_rows(messages).write.mode("overwrite").parquet(target)
    return spark.read.schema("partition int, offset bigint, reason string").parquet(target)
