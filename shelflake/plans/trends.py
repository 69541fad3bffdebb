"""Jobs on the development of stores, books and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import catalog, editions, trends
from shelflake.session import new_run_dir, prepare_session
from shelflake.sources.tables import read_named, write_snapshot


def customer_reach(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """How many different customers each store reaches in a day, a week and four weeks, within 5 %.

    The events are read once, to save one sketch per store and date at ``summaries``; every
    other span of dates or set of stores can be answered from there with ``trends.distinct_customers``.
    """
    prepare_session(spark)
    path = summaries or f"{new_run_dir(spark, 'customer_reach')}/customers"
    write_snapshot(trends.customer_sketches(read_named(spark, tables_dir, "store_events")), path)
    return trends.customer_reach(spark.read.schema("store_id string, business_date date, customers binary").parquet(path))


CUSTOMERS_PER_SPAN_SQL = """
WITH e AS (SELECT DISTINCT store_id, customer_id, business_date FROM store_events
           WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND business_date IS NOT NULL),
d AS (SELECT DISTINCT store_id, business_date FROM e)
SELECT store_id, d.business_date, count(DISTINCT customer_id) FILTER (e.business_date = d.business_date) AS customers_day,
       count(DISTINCT customer_id) FILTER (e.business_date > d.business_date - 7) AS customers_week,
       count(DISTINCT customer_id) AS customers_4_weeks
FROM d JOIN e USING (store_id) WHERE e.business_date BETWEEN d.business_date - 27 AND d.business_date GROUP BY ALL
"""


def sales_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each store stopped selling a book, for how long, and how well it sold just before."""
    prepare_session(spark)
    return trends.sales_gaps(read_named(spark, tables_dir, "sales_items"))


SALES_GAPS_SQL = """
WITH s AS (SELECT * FROM sales_items WHERE store_id IS NOT NULL AND isbn IS NOT NULL AND business_date IS NOT NULL),
d AS (SELECT DISTINCT store_id, isbn, business_date AS last_sold FROM s),
g AS (SELECT *, lead(last_sold) OVER (PARTITION BY store_id, isbn ORDER BY last_sold) AS next_sold,
             (SELECT max(business_date) FROM s) AS newest FROM d)
SELECT store_id, isbn, last_sold, next_sold, CAST(coalesce(next_sold - 1, newest) - last_sold AS INTEGER) AS gap_days,
       (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM s
        WHERE s.store_id = g.store_id AND s.isbn = g.isbn AND business_date BETWEEN last_sold - 6 AND last_sold) AS units_before
FROM g WHERE coalesce(next_sold - 1, newest) > last_sold
"""


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by store, genre and week, with every subtotal."""
    prepare_session(spark)
    return trends.revenue_cube(read_named(spark, tables_dir, "sales_items"))


REVENUE_CUBE_SQL = """
WITH s AS (SELECT store_id, genre, CAST(date_trunc('week', business_date) AS DATE) AS week_start, quantity, line_total FROM sales_items)
SELECT store_id, genre, week_start, grouping(store_id) = 1 AS all_stores, grouping(genre) = 1 AS all_genres,
       grouping(week_start) = 1 AS all_weeks, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       coalesce(sum(line_total), 0) AS total_sales
FROM s GROUP BY CUBE (store_id, genre, week_start)
"""


def revenue_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's daily revenue beside what is usual for the weekday, with the dates that are far off."""
    prepare_session(spark)
    return trends.revenue_outliers(read_named(spark, tables_dir, "sales_items"))


REVENUE_OUTLIERS_SQL = """
WITH d AS (SELECT store_id, business_date, round(coalesce(sum(line_total), 0) * 100) AS total FROM sales_items
           WHERE store_id IS NOT NULL AND business_date IS NOT NULL GROUP BY ALL),
u AS (SELECT d.store_id, d.business_date, any_value(d.total) AS total, median(o.total) AS usual
      FROM d LEFT JOIN d o ON o.store_id = d.store_id AND o.business_date <> d.business_date
       AND abs(o.business_date - d.business_date) <= 28 AND (o.business_date - d.business_date) % 7 = 0 GROUP BY ALL),
v AS (SELECT u.store_id, u.business_date, any_value(u.total) AS total, any_value(u.usual) AS usual, median(abs(n.total - n.usual)) AS spread
      FROM u JOIN u n ON n.store_id = u.store_id AND abs(n.business_date - u.business_date) <= 28 GROUP BY ALL)
SELECT store_id, business_date, total / 100 AS total_sales, usual / 100 AS usual_sales, spread / 100 AS usual_deviation,
       coalesce(abs(total - usual) > 5 * spread, false) AS is_outlier
FROM v
"""


def price_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue of each repriced book in the week before and after every price announcement."""
    prepare_session(spark)
    return trends.price_change_effect(read_named(spark, tables_dir, "store_events"), read_named(spark, tables_dir, "sales_items"))


PRICE_CHANGE_EFFECT_SQL = """
WITH t AS (
  SELECT i.isbn AS isbn, event_ts AS announced_ts, max(i.price) AS new_price
  FROM (SELECT event_ts, unnest(items) AS i FROM store_events WHERE event_type = 'price_update')
  WHERE i.isbn IS NOT NULL AND i.price IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(new_price) OVER (PARTITION BY isbn ORDER BY announced_ts) AS previous_price FROM t)
SELECT p.isbn, announced_ts, any_value(previous_price) AS previous_price, any_value(new_price) AS new_price,
       CAST(coalesce(sum(quantity) FILTER (event_ts < announced_ts), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(quantity) FILTER (event_ts >= announced_ts), 0) AS BIGINT) AS units_after,
       coalesce(sum(line_total) FILTER (event_ts < announced_ts), 0) AS revenue_before,
       coalesce(sum(line_total) FILTER (event_ts >= announced_ts), 0) AS revenue_after
FROM p LEFT JOIN sales_items s ON s.isbn = p.isbn AND event_ts >= announced_ts - INTERVAL 168 HOUR
 AND event_ts < announced_ts + INTERVAL 168 HOUR
GROUP BY p.isbn, announced_ts
"""


def missing_catalog_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft catalog entries for books that are sold but not in the catalog."""
    prepare_session(spark)
    return catalog.missing_books(read_named(spark, tables_dir, "sales_items"), read_named(spark, tables_dir, "books"))


MISSING_CATALOG_BOOKS_SQL = """
WITH s AS (SELECT *, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS name FROM sales_items
           WHERE isbn <> '' AND isbn NOT IN (SELECT isbn FROM books)),
t AS (SELECT isbn, name, row_number() OVER (PARTITION BY isbn ORDER BY count(*) DESC, name) AS place
      FROM s WHERE name <> '' GROUP BY isbn, name),
g AS (SELECT isbn, genre, row_number() OVER (PARTITION BY isbn ORDER BY count(*) DESC, genre) AS place
      FROM s WHERE genre <> '' GROUP BY isbn, genre),
p AS (SELECT isbn, unit_price, row_number() OVER (PARTITION BY isbn ORDER BY event_ts DESC NULLS LAST, unit_price DESC) AS place
      FROM s WHERE unit_price IS NOT NULL)
SELECT s.isbn, any_value(t.name) AS title, any_value(g.genre) AS genre, any_value(p.unit_price) AS price,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, coalesce(sum(line_total), 0) AS total_sales,
       min(business_date) AS first_sold
FROM s LEFT JOIN t ON t.isbn = s.isbn AND t.place = 1 LEFT JOIN g ON g.isbn = s.isbn AND g.place = 1
LEFT JOIN p ON p.isbn = s.isbn AND p.place = 1 GROUP BY s.isbn
"""


def same_work_titles(books: DataFrame) -> DataFrame:
    """Pairs of ISBNs of one work, found in spite of small differences in title and author."""
    prepare_session(books.sparkSession)
    return editions.similar_works(books)
