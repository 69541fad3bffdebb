"""Sales analytics over Silver lines: counts, revenue, trailing windows and top-k.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
ISBN or store is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.events import utc_date
from shelflake.sources.tables import on_date, trailing_dates


def money_sum(column: str | Column) -> Column:
    """Sum of the non-null amounts; 0 when there are none."""
    return F.coalesce(F.sum(column), F.lit(0.0))


def units_sum(column: str | Column) -> Column:
    """Sum of the non-null quantities as a bigint; 0 when there are none."""
    return F.coalesce(F.sum(F.col(column) if isinstance(column, str) else column).cast("bigint"),
                      F.lit(0).cast("bigint"))


def trailing_days(df: DataFrame, day: date | str, days: int = 7, column: str = "business_date") -> DataFrame:
    """Keep ``day - days <= column <= day``, both ends included (``days + 1`` dates)."""
    return trailing_dates(df, day, days, column)


def with_event_date(sales: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC calendar date of ``event_ts``."""
    return sales.withColumn("event_date", utc_date(F.col("event_ts")))


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` (nulls form their own group), ascending, nulls last."""
    return df.groupBy(column).count().orderBy(F.col(column).asc_nulls_last())


def count_lines_by_isbn(lines: DataFrame) -> DataFrame:
    """Lines (not units) per ISBN, most first; ties by ISBN ascending, nulls last."""
    return (lines.groupBy("isbn").count()
            .orderBy(F.col("count").desc(), F.col("isbn").asc_nulls_last()))


def daily_sales(sales: DataFrame) -> DataFrame:
    """Gross revenue per business date, ascending."""
    return (sales.groupBy("business_date").agg(money_sum("line_total").alias("total_sales"))
            .orderBy(F.col("business_date").asc_nulls_last()))


def daily_sales_by_store(sales: DataFrame) -> DataFrame:
    """Gross revenue per store and event date, ordered by store then date."""
    return (with_event_date(sales).groupBy("store_id", "event_date")
            .agg(money_sum("line_total").alias("total_sales"))
            .orderBy(F.col("store_id").asc_nulls_last(), F.col("event_date").asc_nulls_last()))


def distinct_stores(sales: DataFrame) -> DataFrame:
    """Stores that have sales lines."""
    return sales.select("store_id").distinct()


def units_sold(sales: DataFrame, day: date | str) -> DataFrame:
    """Units per ISBN on one date; an ISBN whose quantities are all null sold 0 units."""
    return on_date(sales, day).groupBy("isbn").agg(units_sum("quantity").alias("units_sold"))


def total_sales(sales: DataFrame, day: date | str) -> DataFrame:
    """Gross revenue of one date; always one row."""
    return on_date(sales, day).agg(money_sum("line_total").alias("total_sales_today"))


def avg_unit_price(sales: DataFrame, day: date | str) -> DataFrame:
    """Mean unit price over the lines of one date, not weighted by quantity; always one row."""
    return on_date(sales, day).agg(F.avg("unit_price").alias("avg_unit_price"))


def store_sales_trailing(sales: DataFrame, day: date | str, days: int = 7) -> DataFrame:
    """Revenue per store and date over ``[day - days, day]``; missing days are not filled."""
    return (trailing_days(sales, day, days)
            .groupBy("store_id", "business_date").agg(money_sum("line_total").alias("total_sales"))
            .select("store_id", "business_date", "total_sales")
            .orderBy(F.col("business_date").asc_nulls_last(), F.col("store_id").asc_nulls_last()))


def with_authors(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Attach the catalog author to every line; unmatched or null ISBNs get a null author.

    ``books`` has one row per ISBN, so no line is multiplied. The planner
    broadcasts the catalog when its estimated size is under the broadcast
    threshold and otherwise sort-merge joins it; adaptive execution splits a
    hot ISBN's partition of sales.
    """
    authors = books.select("isbn", "author")
    return sales.join(authors, on="isbn", how="left").select(*sales.columns, "author")


def _book_totals(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(units_sum("quantity").alias("total_quantity"),
                                    money_sum("line_total").alias("total_revenue"))


def top_books(sales: DataFrame, day: date | str, k: int = 3) -> DataFrame:
    """The ``k`` (isbn, title) groups of one date with the most units sold.

    Ties go to the smaller ISBN, then the smaller title, nulls last.
    """
    return (_book_totals(on_date(sales, day), "isbn", "title")
            .orderBy(F.col("total_quantity").desc(), F.col("isbn").asc_nulls_last(),
                     F.col("title").asc_nulls_last())
            .limit(k))


def top_books_every_date(sales: DataFrame, k: int = 3) -> DataFrame:
    """``top_books`` for every non-null business date at once.

    The ranking window keeps only the top ``k`` per date before and after the
    shuffle (a window group limit), so no date's groups pile up in one task.
    """
    totals = _book_totals(sales.where(F.col("business_date").isNotNull()), "business_date", "isbn", "title")
    rank = Window.partitionBy("business_date").orderBy(
        F.col("total_quantity").desc(), F.col("isbn").asc_nulls_last(), F.col("title").asc_nulls_last())
    return (totals.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= k)
            .select("business_date", "isbn", "title", "total_quantity", "total_revenue"))


def top_authors(sales: DataFrame, books: DataFrame, day: date | str, days: int = 7, k: int = 5) -> DataFrame:
    """The ``k`` authors with the most units over ``[day - days, day]``; null is a group too.

    Lines are first reduced to one row per ISBN (partial aggregation inside
    each task), so the catalog join sees at most one row per book instead of
    every sales line, and a best-seller's lines never meet the join.
    """
    window = trailing_days(sales.select("business_date", "isbn", "quantity", "line_total"), day, days)
    per_book = window.groupBy("isbn").agg(F.sum("quantity").alias("quantity"),
                                          F.sum("line_total").alias("line_total"))
    return (_book_totals(with_authors(per_book, books), "author")
            .orderBy(F.col("total_quantity").desc(), F.col("author").asc_nulls_last())
            .limit(k))


def returns_rate(sales_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Units sold and returned per store and business date, with returned / sold.

    Both sides are reduced to one row per (store, date) before they meet, so
    the join is between two small aggregates. A (store, date) with returns but
    no sales has a null rate; so does one whose sold units are 0.
    """
    keys = ["store_id", "business_date"]
    sold = sales_lines.groupBy(*keys).agg(units_sum("quantity").alias("units_sold"))
    returned = return_lines.groupBy(*keys).agg(units_sum("quantity").alias("units_returned"))
    both = sold.join(returned, on=[sold[k].eqNullSafe(returned[k]) for k in keys], how="full_outer")
    return both.select(
        *[F.coalesce(sold[k], returned[k]).alias(k) for k in keys],
        F.coalesce(F.col("units_sold"), F.lit(0).cast("bigint")).alias("units_sold"),
        F.coalesce(F.col("units_returned"), F.lit(0).cast("bigint")).alias("units_returned"),
        F.when(F.col("units_sold") > 0, F.coalesce(F.col("units_returned"), F.lit(0)) / F.col("units_sold"))
        .alias("return_rate"),
    ).orderBy(F.col("business_date").asc_nulls_last(), F.col("store_id").asc_nulls_last())


def genre_revenue_share(sales_lines: DataFrame) -> DataFrame:
    """Gross revenue per business date and genre (as sold), with the genre's share of the day.

    Lines are reduced to one row per (date, genre) before the per-date total
    is taken, so the ranking window only sees a handful of rows per date.
    Days whose revenue is 0 have a null share.
    """
    per_genre = sales_lines.groupBy("business_date", "genre").agg(money_sum("line_total").alias("revenue"))
    day_total = F.sum("revenue").over(Window.partitionBy("business_date"))
    return (per_genre.withColumn("share", F.when(day_total != 0, F.col("revenue") / day_total))
            .orderBy(F.col("business_date").asc_nulls_last(), F.col("genre").asc_nulls_last()))


SUMMARY_KEYS = ("business_date", "store_id", "isbn", "title")


def daily_sales_summary(sales_lines: DataFrame) -> DataFrame:
    """Units and gross revenue per business date, store, ISBN and title.

    The columns keep the Silver names ``quantity`` and ``line_total`` (now
    sums), so every sum-based metric here (revenue per date or store, top
    books, top authors, units sold) gives the same answer from the summary as
    from the lines, while reading far fewer rows. A group whose quantities are
    all null keeps a null ``quantity``, as the lines would sum to nothing.
    """
    return sales_lines.groupBy(*SUMMARY_KEYS).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("line_total").alias("line_total"),
        F.count(F.lit(1)).alias("lines"))


def classic_sales(sales_lines: DataFrame, books: DataFrame, day: date | str, days: int = 7) -> DataFrame:
    """Units and revenue of classic versus other books over ``[day - days, day]``.

    Lines are reduced to one row per ISBN before the catalog join, as for the
    author report. ``is_classic`` is null for lines whose ISBN is null or not
    in the catalog, or whose catalog flag is null; that is a group of its own.
    """
    window = trailing_days(sales_lines.select("business_date", "isbn", "quantity", "line_total"), day, days)
    per_book = window.groupBy("isbn").agg(F.sum("quantity").alias("quantity"),
                                          F.sum("line_total").alias("line_total"))
    flagged = per_book.join(books.select("isbn", "is_classic"), on="isbn", how="left")
    return (flagged.groupBy("is_classic").agg(units_sum("quantity").alias("total_quantity"),
                                              money_sum("line_total").alias("total_revenue"))
            .orderBy(F.col("is_classic").asc_nulls_last()))


def weekly_store_trend(lines: DataFrame) -> DataFrame:
    """Revenue per store and ISO week, and its change from the calendar week just before.

    The change is null where the store has no lines in that week. Lines without a date
    form one group per store, and a null store is a store of its own.
    """
    day = F.col("business_date")
    weeks = (lines.groupBy("store_id", F.to_date(F.date_trunc("week", day)).alias("monday"))
             .agg(F.coalesce(F.sum("line_total"), F.lit(0.0)).alias("total_sales")))
    order = Window.partitionBy("store_id").orderBy("monday")
    follows = F.lag("monday").over(order) == F.date_sub("monday", 7)
    return weeks.select("store_id", F.extract(F.lit("YEAROFWEEK"), "monday").cast("int").alias("iso_year"),
                        F.weekofyear("monday").alias("iso_week"), "total_sales",
                        F.when(follows, F.col("total_sales") - F.lag("total_sales").over(order)).alias("change"))
