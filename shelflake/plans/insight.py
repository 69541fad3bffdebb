"""Jobs that look across events, sales and stock: checks of the books, demand and prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import demand, ledger
from shelflake.plans.ingest import SILVER_BACKFILL_SQL
from shelflake.session import prepare_session
from shelflake.sources.tables import read_named

LAST_KNOWN_DATE = date(2026, 3, 21)


def bronze_silver_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the Silver tables lack or have too much, per line kind and date, against Bronze."""
    prepare_session(spark)
    return ledger.reconcile_silver(*(read_named(spark, tables_dir, name)
                                     for name in ("store_events", "sales_items", "returns_items")))


BRONZE_SILVER_RECONCILIATION_SQL = f"""
WITH e AS ({SILVER_BACKFILL_SQL}),
a AS (SELECT 'sale' AS line_kind, * FROM sales_items UNION ALL SELECT 'return', * FROM returns_items),
counted(line_kind, business_date, expected, actual, missing, surplus) AS (
  SELECT line_kind, business_date, 1, 0, 0, 0 FROM e
  UNION ALL SELECT line_kind, business_date, 0, 1, 0, 0 FROM a
  UNION ALL SELECT line_kind, business_date, 0, 0, 1, 0 FROM (SELECT * FROM e EXCEPT ALL SELECT * FROM a)
  UNION ALL SELECT line_kind, business_date, 0, 0, 0, 1 FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM e))
SELECT line_kind, business_date, CAST(sum(expected) AS BIGINT) AS expected_lines, CAST(sum(actual) AS BIGINT) AS actual_lines,
       CAST(sum(missing) AS BIGINT) AS missing_lines, CAST(sum(surplus) AS BIGINT) AS surplus_lines
FROM counted GROUP BY ALL
"""


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each date's revenue as first reported, with late events, and without repeated ones."""
    prepare_session(spark)
    return ledger.restate_revenue(read_named(spark, tables_dir, "store_events"))


REVENUE_RESTATEMENT_SQL = """
WITH p AS (
  SELECT *, coalesce(list_sum(list_transform(items, lambda i: coalesce(i.price * i.quantity, 0))), 0) AS revenue,
         ingest_ts >= business_date + INTERVAL 1 DAY AS late,
         row_number() OVER (PARTITION BY business_date, event_type, "timestamp", store_id, store_name, customer_id,
                            items, total_amount, payment_method, loyalty_member) AS copy
  FROM store_events WHERE event_type = 'purchase' AND business_date IS NOT NULL)
SELECT business_date, coalesce(sum(revenue) FILTER (NOT late), 0) AS reported_revenue, sum(revenue) AS current_revenue,
       sum(revenue) FILTER (copy = 1) AS corrected_revenue, count(*) FILTER (late) AS late_rows,
       count(*) FILTER (copy > 1) AS repeated_rows
FROM p GROUP BY business_date
"""


def stock_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running stock balance of every book in every store."""
    prepare_session(spark)
    return ledger.stock_ledger(read_named(spark, tables_dir, "store_events"))


STOCK_LEDGER_SQL = """
WITH m AS (SELECT store_id, business_date, event_type, unnest(items) AS i FROM store_events
           WHERE event_type IN ('purchase', 'return', 'inventory_adjustment')),
d AS (SELECT store_id, i.isbn AS isbn, business_date,
             CAST(coalesce(sum(i.quantity) FILTER (event_type = 'purchase'), 0) AS BIGINT) AS sold,
             CAST(coalesce(sum(i.quantity) FILTER (event_type = 'return'), 0) AS BIGINT) AS returned,
             CAST(coalesce(sum(i.quantity) FILTER (event_type = 'inventory_adjustment'), 0) AS BIGINT) AS adjusted
      FROM m WHERE i.isbn IS NOT NULL GROUP BY ALL)
SELECT *, returned + adjusted - sold AS net_change,
       CAST(sum(returned + adjusted - sold) OVER (PARTITION BY store_id, isbn ORDER BY business_date NULLS FIRST) AS BIGINT)
       AS balance
FROM d
"""


def announced_price_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales made at another price than the one last announced."""
    prepare_session(spark)
    return ledger.announced_price_audit(read_named(spark, tables_dir, "sales_items"),
                                        read_named(spark, tables_dir, "store_events"))


ANNOUNCED_PRICE_AUDIT_SQL = """
WITH told AS (
  SELECT i.isbn AS isbn, event_ts, max(i.price) AS price
  FROM (SELECT event_ts, unnest(items) AS i FROM store_events WHERE event_type = 'price_update')
  WHERE i.isbn IS NOT NULL AND i.price IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL)
SELECT s.store_id, s.customer_id, s.isbn, s.event_ts, s.quantity, s.unit_price, t.price AS announced_price,
       t.event_ts AS announced_ts, s.quantity * (s.unit_price - t.price) AS revenue_gap
FROM sales_items s ASOF JOIN told t ON s.isbn = t.isbn AND s.event_ts >= t.event_ts
WHERE abs(s.unit_price - t.price) > 0.005
"""


def book_demand_forecast(spark: SparkSession, tables_dir: str, last_known: date = LAST_KNOWN_DATE) -> DataFrame:
    """The units each store will sell of each book in the week after ``last_known``, beside what it did sell."""
    prepare_session(spark)
    return demand.demand_forecast(read_named(spark, tables_dir, "sales_items"), last_known)


def books_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of books that share baskets, and how much more often than chance."""
    prepare_session(spark)
    return demand.bought_together(read_named(spark, tables_dir, "store_events"))


BOOKS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT row_number() OVER () AS id, items FROM store_events WHERE event_type = 'purchase'),
h AS (SELECT DISTINCT id, i.isbn AS isbn FROM (SELECT id, unnest(items) AS i FROM b) WHERE i.isbn IS NOT NULL),
n AS (SELECT isbn, count(*) AS n FROM h GROUP BY isbn),
p AS (SELECT x.isbn AS isbn_a, y.isbn AS isbn_b, count(*) AS baskets
      FROM h x JOIN h y ON x.id = y.id AND x.isbn < y.isbn GROUP BY ALL)
SELECT isbn_a, isbn_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets * (SELECT count(DISTINCT id) FROM h) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.isbn = isbn_a JOIN n b ON b.isbn = isbn_b
"""


def book_demand_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each book is browsed, put in a cart, bought and returned."""
    prepare_session(spark)
    return demand.demand_funnel(read_named(spark, tables_dir, "store_events"))


BOOK_DEMAND_FUNNEL_SQL = """
WITH b AS (SELECT row_number() OVER () AS id, event_type AS t, items FROM store_events
           WHERE event_type IN ('browse', 'add_to_cart', 'purchase', 'return')),
h AS (SELECT DISTINCT id, t, i.isbn AS isbn FROM (SELECT id, t, unnest(items) AS i FROM b) WHERE i.isbn IS NOT NULL)
SELECT isbn, count(*) FILTER (t = 'browse') AS browses, count(*) FILTER (t = 'add_to_cart') AS cart_adds,
       count(*) FILTER (t = 'purchase') AS purchases, count(*) FILTER (t = 'return') AS returns,
       purchases / nullif(browses, 0) AS purchase_rate, returns / nullif(purchases, 0) AS return_rate
FROM h GROUP BY isbn
"""
