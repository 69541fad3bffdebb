"""End-of-day sheets of many dates at once, as they were saved and as all events now give them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.events import utc_date
from shelflake.operators.sales import money_sum, units_sum, with_authors

MONEY = ("total_sales_today", "total_sales", "total_revenue")


def sheets_before_and_after(lines: DataFrame, books: DataFrame, days: int, top_books: int, top_authors: int) -> dict[str, DataFrame]:
    """The sheets that read sales, for every report date that late events may have changed.

    ``lines`` are sales lines with their event's ``ingest_ts``. Each sheet has its usual columns, the
    ``report_date``, and ``saved``: true for the rows made from what was known when that date ended
    (UTC), false for those made from all lines. Lines are added up per date, store and book before they are
    repeated for the ``days + 1`` reports that read them.
    """
    cells = (lines.where(F.col("business_date").isNotNull())
             .groupBy("business_date", utc_date(F.col("ingest_ts")).alias("known"), "store_id", "isbn", "title")
             .agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total")))
    dates = cells.select(F.col("business_date").alias("report_date")).distinct()
    ends = F.explode(F.sequence("business_date", F.date_add("business_date", days))).alias("report_date")
    read = cells.select("*", ends).join(dates, "report_date", "left_semi")
    late = read.where(F.col("known") > F.col("report_date")).select("report_date").distinct()
    versions = F.when(F.col("known") > F.col("report_date"), F.array(F.lit(False))).otherwise(F.array(F.lit(True), F.lit(False)))
    read = read.join(late, "report_date", "left_semi").withColumn("saved", F.explode(versions))
    report = ["report_date", "saved"]
    today = read.where("business_date = report_date")

    def totals(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*report, *keys).agg(units_sum("quantity").alias("total_quantity"), money_sum("line_total").alias("total_revenue"))

    def best(rows: DataFrame, count: int, *ties: str) -> DataFrame:
        order = Window.partitionBy(*report).orderBy(F.desc("total_quantity"), *(F.col(c).asc_nulls_last() for c in ties))
        return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).drop("place")

    # A date whose events were all late had a saved total too: zero.
    none = late.select("report_date", F.explode(F.array(F.lit(True), F.lit(False))).alias("saved"), F.lit(0.0).alias("line_total"))
    per_book = read.groupBy(*report, "isbn").agg(F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total"))
    return {
        "Total Sales Today": today.select(*report, "line_total").unionByName(none).groupBy(*report).agg(
            money_sum("line_total").alias("total_sales_today")),
        "Sales Over Time": read.groupBy(*report, "store_id", "business_date").agg(money_sum("line_total").alias("total_sales")),
        "Top 3 Books Today": best(totals(today, "isbn", "title"), top_books, "isbn", "title"),
        "Top Authors 7 Days": best(totals(with_authors(per_book, books), "author"), top_authors, "author"),
    }


def changed_rows(sheet: DataFrame) -> DataFrame:
    """Per report date: rows that only the saved sheet has, and rows that only the new one has; amounts to the cent."""
    values = [F.round(F.col(c) * 100).alias(c) if c in MONEY else F.col(c) for c in sheet.columns if c not in ("report_date", "saved")]
    row = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    saved: Column = F.sum(F.when(F.col("saved"), 1).otherwise(-1))
    return (sheet.groupBy("report_date", row.alias("row")).agg(saved.alias("more"))
            .groupBy("report_date").agg(F.sum(F.greatest("more", F.lit(0))).alias("removed_rows"),
                                        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("added_rows"))
            .where("removed_rows + added_rows > 0"))
