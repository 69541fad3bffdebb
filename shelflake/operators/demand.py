"""Demand per book: the path from browsing to return, books bought together, and next week's units."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.operators.events import PURCHASE, RETURN, filter_event_type
from shelflake.operators.sales import units_sum

FUNNEL = {"browses": "browse", "cart_adds": "add_to_cart", "purchases": PURCHASE, "returns": RETURN}


def _books_of(items: str) -> Column:
    """The distinct non-null ISBNs of a basket, sorted; none for a null basket."""
    isbns = F.filter(F.col(f"{items}.isbn"), lambda isbn: isbn.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(isbns)), F.array().cast("array<string>"))


def demand_funnel(bronze: DataFrame) -> DataFrame:
    """Events per book that browse it, add it to a cart, buy it and return it, with the rates between them.

    An event counts once per book however often it lists the book. Rates are
    null where there is nothing to divide by.
    """
    held = (bronze.where(F.col("event_type").isin(list(FUNNEL.values())))
            .select("event_type", F.explode(_books_of("items")).alias("isbn")))
    return (held.groupBy("isbn").agg(*[F.count_if(F.col("event_type") == kind).alias(n) for n, kind in FUNNEL.items()])
            .withColumns({"purchase_rate": F.try_divide("purchases", "browses"),
                          "return_rate": F.try_divide("returns", "purchases")}))


def bought_together(bronze: DataFrame) -> DataFrame:
    """Every pair of books that share a basket, and how much more often than chance they do (``lift``).

    Pairs are made within a basket and counted inside each task before they are shuffled, so
    a best-seller sends one row per partner and task. Repeated events count again.
    """
    baskets = (filter_event_type(bronze, PURCHASE).select(_books_of("items").alias("books"))
               .where(F.size("books") > 0))
    total = baskets.agg(F.count(F.lit(1))).scalar()
    per_book = baskets.select(F.explode("books").alias("isbn")).groupBy("isbn").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.select("books", F.posexplode("books").alias("at", "isbn_a"))
    pairs = (first.select("isbn_a", F.explode(F.slice("books", F.col("at") + 2, F.size("books"))).alias("isbn_b"))
             .groupBy("isbn_a", "isbn_b").agg(F.count(F.lit(1)).alias("baskets")))
    return (pairs.join(per_book.select(F.col("isbn").alias("isbn_a"), F.col("n").alias("baskets_a")), "isbn_a")
            .join(per_book.select(F.col("isbn").alias("isbn_b"), F.col("n").alias("baskets_b")), "isbn_b")
            .select("isbn_a", "isbn_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total
                     / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))


def demand_forecast(sales_lines: DataFrame, last_known: date, history_days: int = 28, horizon: int = 7,
                    prior_days: int = 28) -> DataFrame:
    """Units each store will sell of each book in the ``horizon`` days after ``last_known``, beside those it did sell.

    The forecast is a daily rate over the last ``history_days`` days, or over those
    since the first sale of any book where the table is younger. A rate from a few
    sales is mostly luck, so ``prior_days`` at the expected rate are mixed in: the book's sales in all
    stores times this store's share of all sales. Lines after ``last_known`` only count towards ``actual_units``.
    """
    day, quantity = F.col("business_date"), F.col("quantity")
    lines = sales_lines.where(F.col("store_id").isNotNull() & F.col("isbn").isNotNull()
                              & (day <= last_known + timedelta(days=horizon)))
    recent = (day > last_known - timedelta(days=history_days)) & (day <= last_known)
    pairs = lines.groupBy("store_id", "isbn").agg(
        F.count_if(day <= last_known).alias("known"),
        units_sum(F.when(recent, quantity)).alias("units"),
        units_sum(F.when(day > last_known, quantity)).alias("actual_units")).where("known > 0")
    first = lines.where(recent).agg(F.min(day)).scalar()
    days = F.coalesce(F.datediff(F.lit(last_known), first) + 1, F.lit(history_days))
    per_book = pairs.groupBy("isbn").agg(F.sum("units").alias("book_units"))
    per_store = pairs.groupBy("store_id").agg(F.sum("units").alias("store_units"))
    share = F.coalesce(F.try_divide(F.col("store_units"), pairs.agg(F.sum("units")).scalar()), F.lit(0.0))
    expected = F.col("book_units") * share / days
    rate = (F.col("units") + expected * prior_days) / (days + prior_days)
    return pairs.join(per_book, "isbn").join(per_store, "store_id").select(
        "store_id", "isbn", F.greatest(F.lit(0.0), rate * horizon).alias("forecast_units"), "actual_units")
