"""Everyday exploration of the Bronze and Silver tables: counts, revenue, shapes and audits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import audit, sales
from shelflake.schemas import TABLES
from shelflake.session import prepare_session
from shelflake.sources.tables import first_rows, read_named

# Default date of the single-day exploration queries.
EXPLORATION_DATE = date(2026, 3, 2)


def events_per_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events per business date, the null date included."""
    prepare_session(spark)
    return sales.count_by(read_named(spark, tables_dir, "store_events"), "business_date")


EVENTS_PER_BUSINESS_DATE_SQL = """
SELECT business_date, count(*) AS count FROM store_events
GROUP BY business_date ORDER BY business_date NULLS LAST
"""


def sales_lines_per_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver sales lines per business date."""
    prepare_session(spark)
    return sales.count_by(read_named(spark, tables_dir, "sales_items"), "business_date")


SALES_LINES_PER_BUSINESS_DATE_SQL = """
SELECT business_date, count(*) AS count FROM sales_items
GROUP BY business_date ORDER BY business_date NULLS LAST
"""


def return_lines_per_business_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver return lines per business date."""
    prepare_session(spark)
    return sales.count_by(read_named(spark, tables_dir, "returns_items"), "business_date")


RETURN_LINES_PER_BUSINESS_DATE_SQL = """
SELECT business_date, count(*) AS count FROM returns_items
GROUP BY business_date ORDER BY business_date NULLS LAST
"""


def events_per_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events per exact event type."""
    prepare_session(spark)
    return sales.count_by(read_named(spark, tables_dir, "store_events"), "event_type")


EVENTS_PER_TYPE_SQL = """
SELECT event_type, count(*) AS count FROM store_events
GROUP BY event_type ORDER BY event_type NULLS LAST
"""


def sales_lines_per_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines per ISBN, most first."""
    prepare_session(spark)
    return sales.count_lines_by_isbn(read_named(spark, tables_dir, "sales_items"))


SALES_LINES_PER_ISBN_SQL = """
SELECT isbn, count(*) AS count FROM sales_items
GROUP BY isbn ORDER BY count DESC, isbn ASC NULLS LAST
"""


def return_lines_per_isbn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines per ISBN, most first."""
    prepare_session(spark)
    return sales.count_lines_by_isbn(read_named(spark, tables_dir, "returns_items"))


RETURN_LINES_PER_ISBN_SQL = """
SELECT isbn, count(*) AS count FROM returns_items
GROUP BY isbn ORDER BY count DESC, isbn ASC NULLS LAST
"""


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross revenue per business date over the whole sales table."""
    prepare_session(spark)
    return sales.daily_sales(read_named(spark, tables_dir, "sales_items"))


DAILY_REVENUE_SQL = """
SELECT business_date, coalesce(sum(line_total), 0.0) AS total_sales FROM sales_items
GROUP BY business_date ORDER BY business_date NULLS LAST
"""


def daily_revenue_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross revenue per store and UTC calendar date of the event time."""
    prepare_session(spark)
    return sales.daily_sales_by_store(read_named(spark, tables_dir, "sales_items"))


DAILY_REVENUE_BY_STORE_SQL = """
SELECT store_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       coalesce(sum(line_total), 0.0) AS total_sales
FROM sales_items GROUP BY ALL ORDER BY store_id NULLS LAST, event_date NULLS LAST
"""


def stores_with_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct store ids of the sales table."""
    prepare_session(spark)
    return sales.distinct_stores(read_named(spark, tables_dir, "sales_items"))


STORES_WITH_SALES_SQL = "SELECT DISTINCT store_id FROM sales_items"


PROJECT_TABLES = ("event_messages", "store_events", "sales_items", "returns_items",
                  "books", "books_history", "bestseller_lists")


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and top-level columns of every project table."""
    prepare_session(spark)
    return audit.table_shapes({name: read_named(spark, tables_dir, name) for name in PROJECT_TABLES})


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", count(*) AS n_rows, CAST({len(TABLES[name].fields)} AS INTEGER) AS n_columns "
    f"FROM {name}" for name in PROJECT_TABLES)


def table_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` sales lines, in no promised order."""
    prepare_session(spark)
    return first_rows(read_named(spark, tables_dir, "sales_items"), n)


def partition_file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per data file of the Bronze table, with the table total, to check a load file by file."""
    prepare_session(spark)
    return audit.file_row_counts(read_named(spark, tables_dir, "store_events"))


def avg_unit_price(spark: SparkSession, tables_dir: str, day: date = EXPLORATION_DATE) -> DataFrame:
    """Mean unit price of the lines sold on one date."""
    prepare_session(spark)
    return sales.avg_unit_price(read_named(spark, tables_dir, "sales_items"), day)


AVG_UNIT_PRICE_SQL = """
SELECT avg(unit_price) AS avg_unit_price FROM sales_items WHERE business_date = DATE '2026-03-02'
"""


def basket_size_stats(spark: SparkSession, tables_dir: str, day: date = EXPLORATION_DATE) -> DataFrame:
    """Count, nulls, mean, deviation, extremes and quartiles of units per purchase on one date."""
    prepare_session(spark)
    return audit.basket_stats(read_named(spark, tables_dir, "store_events"), day)


BASKET_SIZE_STATS_SQL = """
WITH units AS (
  SELECT CASE WHEN items IS NULL THEN NULL
              ELSE coalesce(list_sum(list_transform(items, lambda x: coalesce(x.quantity, 0))), 0) END AS u
  FROM store_events WHERE event_type = 'purchase' AND business_date = DATE '2026-03-02'
), s AS (
  SELECT count(u) AS n, count(*) - count(u) AS nulls, avg(u) AS mean, stddev_samp(u) AS std,
         min(u) AS mn, max(u) AS mx, list_sort(list(u) FILTER (WHERE u IS NOT NULL)) AS sorted
  FROM units
)
SELECT 'count' AS statistic, CAST(n AS DOUBLE) AS units_sold FROM s
UNION ALL SELECT 'null_count', CAST(nulls AS DOUBLE) FROM s
UNION ALL SELECT 'mean', CAST(mean AS DOUBLE) FROM s
UNION ALL SELECT 'std', CAST(std AS DOUBLE) FROM s
UNION ALL SELECT 'min', CAST(mn AS DOUBLE) FROM s
UNION ALL SELECT '25%', CAST(sorted[CAST(floor((n - 1) * 0.25 + 0.5) AS BIGINT) + 1] AS DOUBLE) FROM s
UNION ALL SELECT '50%', CAST(sorted[CAST(floor((n - 1) * 0.5 + 0.5) AS BIGINT) + 1] AS DOUBLE) FROM s
UNION ALL SELECT '75%', CAST(sorted[CAST(floor((n - 1) * 0.75 + 0.5) AS BIGINT) + 1] AS DOUBLE) FROM s
UNION ALL SELECT 'max', CAST(mx AS DOUBLE) FROM s
"""


def basket_total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze events whose stated total disagrees with their items."""
    prepare_session(spark)
    return audit.basket_total_mismatches(read_named(spark, tables_dir, "store_events"))


BASKET_TOTAL_MISMATCHES_SQL = """
WITH checked AS (
  SELECT kafka_offset, event_type, business_date, total_amount,
         coalesce(list_sum(list_transform(items,
             lambda x: CAST(round(x.price, 2) AS DECIMAL(18,2)) * greatest(x.quantity, 0))), 0) AS expected
  FROM store_events
  WHERE total_amount IS NOT NULL AND items IS NOT NULL
    AND len(list_filter(items, lambda x: x IS NULL OR x.price IS NULL OR x.quantity IS NULL)) = 0
)
SELECT kafka_offset, event_type, business_date, total_amount, CAST(expected AS DOUBLE) AS expected_total
FROM checked WHERE CAST(round(total_amount, 2) AS DECIMAL(18,2)) <> expected
"""


def ingest_batch_audit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Rows and offset range of the latest ``n`` Bronze micro-batches."""
    prepare_session(spark)
    return audit.ingest_audit(read_named(spark, tables_dir, "store_events"), n)


INGEST_BATCH_AUDIT_SQL = """
SELECT ingest_ts, count(*) AS rows, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM store_events GROUP BY ingest_ts ORDER BY ingest_ts DESC LIMIT 10
"""


def sales_lines_with_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales line with the current catalog author."""
    prepare_session(spark)
    return sales.with_authors(read_named(spark, tables_dir, "sales_items"),
                              read_named(spark, tables_dir, "books"))


SALES_LINES_WITH_AUTHOR_SQL = """
SELECT s.*, b.author FROM sales_items s LEFT JOIN books b ON s.isbn = b.isbn
"""


def late_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business date: events, events ingested on a later date, mean and largest ingest delay."""
    prepare_session(spark)
    return audit.arrival_lag(read_named(spark, tables_dir, "store_events"))


LATE_EVENT_LAG_SQL = """
SELECT business_date, count(*) AS events,
       count(*) FILTER (WHERE CAST(timezone('UTC', ingest_ts) AS DATE) > business_date) AS late_events,
       avg(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS avg_lag_seconds,
       max(epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS max_lag_seconds
FROM store_events WHERE event_ts IS NOT NULL GROUP BY business_date ORDER BY business_date
"""


def inventory_net_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net units per store and ISBN from Bronze inventory adjustments."""
    prepare_session(spark)
    return audit.inventory_net_change(read_named(spark, tables_dir, "store_events"))


INVENTORY_NET_CHANGE_SQL = """
SELECT store_id, item.isbn AS isbn, count(*) AS adjustments,
       CAST(coalesce(sum(CASE WHEN item.isbn IS NOT NULL THEN item.quantity END), 0) AS BIGINT) AS net_units
FROM (SELECT store_id, unnest(items) AS item FROM store_events WHERE event_type = 'inventory_adjustment')
WHERE item IS NOT NULL
GROUP BY store_id, item.isbn
"""


def latest_price_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest announced price per ISBN from Bronze price updates."""
    prepare_session(spark)
    return audit.latest_price_updates(read_named(spark, tables_dir, "store_events"))


LATEST_PRICE_UPDATES_SQL = """
SELECT isbn, arg_max(price, (event_ts, price)) AS price, max(event_ts) AS updated_at, count(*) AS updates
FROM (SELECT event_ts, item.isbn AS isbn, item.price AS price
      FROM (SELECT event_ts, unnest(items) AS item FROM store_events
            WHERE event_type = 'price_update' AND event_ts IS NOT NULL)
      WHERE item.isbn IS NOT NULL AND item.price IS NOT NULL)
GROUP BY isbn
"""
