"""The end-of-day report and its metrics.

Revenue is gross: returns are never read. The popularity movers are anchored
on the newest history snapshot, not on the report date.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators import popularity, reissue, sales
from shelflake.operators.events import (
    PURCHASE, bronze_events, explode_items, filter_event_type, item_lines, silver_sales,
)
from shelflake.schemas import SALES_SUMMARY
from shelflake.session import new_run_dir, prepare_session, shared_dir
from shelflake.sources.tables import (
    on_date, read_named, read_table, trailing_dates, write_partitions,
)

# Default report date of the jobs below.
REPORT_DATE = date(2026, 3, 10)
TRAILING_DAYS = 7
TOP_BOOKS = 3
TOP_AUTHORS = 5


def units_sold_for_date(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE) -> DataFrame:
    """Units sold per ISBN on one date (null ISBN included), the input of the closing update."""
    prepare_session(spark)
    return sales.units_sold(read_named(spark, tables_dir, "sales_items"), day)


UNITS_SOLD_FOR_DATE_SQL = """
SELECT isbn, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
FROM sales_items WHERE business_date = DATE '2026-03-10' GROUP BY isbn
"""


def total_sales_for_date(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE) -> DataFrame:
    """Metric one: gross revenue of the report date; always one row."""
    prepare_session(spark)
    return sales.total_sales(read_named(spark, tables_dir, "sales_items"), day)


TOTAL_SALES_FOR_DATE_SQL = """
SELECT coalesce(sum(line_total), 0.0) AS total_sales_today
FROM sales_items WHERE business_date = DATE '2026-03-10'
"""


def store_sales_trailing_week(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                              days: int = TRAILING_DAYS) -> DataFrame:
    """Metric two: revenue per store and date over the trailing window ending on the report date."""
    prepare_session(spark)
    return sales.store_sales_trailing(read_named(spark, tables_dir, "sales_items"), day, days)


STORE_SALES_TRAILING_WEEK_SQL = """
SELECT store_id, business_date, coalesce(sum(line_total), 0.0) AS total_sales
FROM sales_items
WHERE business_date BETWEEN DATE '2026-03-10' - INTERVAL 7 DAY AND DATE '2026-03-10'
GROUP BY store_id, business_date ORDER BY business_date NULLS LAST, store_id NULLS LAST
"""


def top_books_for_date(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                       k: int = TOP_BOOKS) -> DataFrame:
    """Metric three: the best-selling (isbn, title) groups of the report date by units."""
    prepare_session(spark)
    return sales.top_books(read_named(spark, tables_dir, "sales_items"), day, k)


TOP_BOOKS_FOR_DATE_SQL = """
SELECT isbn, title, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
       coalesce(sum(line_total), 0.0) AS total_revenue
FROM sales_items WHERE business_date = DATE '2026-03-10'
GROUP BY isbn, title
ORDER BY total_quantity DESC, isbn ASC NULLS LAST, title ASC NULLS LAST LIMIT 3
"""


def top_books_every_date(spark: SparkSession, tables_dir: str, k: int = TOP_BOOKS) -> DataFrame:
    """Metric three backfilled for every business date at once."""
    prepare_session(spark)
    return sales.top_books_every_date(read_named(spark, tables_dir, "sales_items"), k)


TOP_BOOKS_EVERY_DATE_SQL = """
SELECT business_date, isbn, title, total_quantity, total_revenue FROM (
  SELECT business_date, isbn, title, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity,
         coalesce(sum(line_total), 0.0) AS total_revenue
  FROM sales_items WHERE business_date IS NOT NULL GROUP BY business_date, isbn, title
) QUALIFY row_number() OVER (PARTITION BY business_date
                             ORDER BY total_quantity DESC, isbn ASC NULLS LAST, title ASC NULLS LAST) <= 3
"""


def top_authors_trailing_week(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                              days: int = TRAILING_DAYS, k: int = TOP_AUTHORS) -> DataFrame:
    """Metric five: the authors selling the most units over the trailing window."""
    prepare_session(spark)
    return sales.top_authors(read_named(spark, tables_dir, "sales_items"),
                             read_named(spark, tables_dir, "books"), day, days, k)


TOP_AUTHORS_TRAILING_WEEK_SQL = """
SELECT b.author, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS total_quantity,
       coalesce(sum(s.line_total), 0.0) AS total_revenue
FROM sales_items s LEFT JOIN books b ON s.isbn = b.isbn
WHERE s.business_date BETWEEN DATE '2026-03-10' - INTERVAL 7 DAY AND DATE '2026-03-10'
GROUP BY b.author ORDER BY total_quantity DESC, b.author ASC NULLS LAST LIMIT 5
"""


def popularity_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row with its combined popularity, the previous value and the change."""
    prepare_session(spark)
    return popularity.popularity_deltas(read_named(spark, tables_dir, "books_history"))


_DELTAS_SQL = """
SELECT *, combined_popularity - prev_popularity AS popularity_delta FROM (
  SELECT *, lag(combined_popularity) OVER (PARTITION BY isbn
             ORDER BY snapshot_date, base_popularity DESC NULLS LAST) AS prev_popularity
  FROM (SELECT *, base_popularity + real_world_popularity + sales_popularity AS combined_popularity
        FROM books_history))
"""
POPULARITY_DELTAS_SQL = _DELTAS_SQL


def biggest_popularity_increase(spark: SparkSession, tables_dir: str, days: int = TRAILING_DAYS) -> DataFrame:
    """Metric four (a): the largest one-step popularity change in the newest week of history."""
    prepare_session(spark)
    return popularity.biggest_increase(read_named(spark, tables_dir, "books_history"), days)


def _mover_sql(order: str) -> str:
    return f"""
SELECT * FROM ({_DELTAS_SQL}) d
WHERE snapshot_date >= (SELECT max(snapshot_date) FROM books_history) - INTERVAL 7 DAY
  AND popularity_delta IS NOT NULL
ORDER BY popularity_delta {order}, isbn ASC NULLS LAST, snapshot_date ASC LIMIT 1
"""


BIGGEST_POPULARITY_INCREASE_SQL = _mover_sql("DESC")


def biggest_popularity_decrease(spark: SparkSession, tables_dir: str, days: int = TRAILING_DAYS) -> DataFrame:
    """Metric four (b): the smallest one-step popularity change in the newest week of history."""
    prepare_session(spark)
    return popularity.biggest_decrease(read_named(spark, tables_dir, "books_history"), days)


BIGGEST_POPULARITY_DECREASE_SQL = _mover_sql("ASC")


SHEETS = ("Total Sales Today", "Sales Over Time", "Top 3 Books Today", "Biggest Increase",
          "Biggest Decrease", "Top Authors 7 Days")


def daily_report(sales_df: DataFrame, books: DataFrame, history: DataFrame, day: date | str,
                 days: int = TRAILING_DAYS, share_movers: bool = False) -> dict[str, DataFrame]:
    """The six report sheets for ``day``, as plans over pruned scans.

    Day-level sheets read only that date, the trailing sheets only their
    ``days + 1`` dates; the movers read the history. With ``share_movers``
    the newest week's deltas are computed once and checkpointed to the
    shared folder, so both mover sheets read that small result instead of
    each running the window over the whole history.
    """
    window = trailing_dates(sales_df, day, days)
    recent = popularity.recent_deltas(history, days)
    if share_movers:
        recent = recent.checkpoint(eager=True)
    return {
        "Total Sales Today": sales.total_sales(sales_df, day),
        "Sales Over Time": sales.store_sales_trailing(window, day, days),
        "Top 3 Books Today": sales.top_books(on_date(sales_df, day), day, TOP_BOOKS),
        "Biggest Increase": popularity.top_mover(recent, largest=True),
        "Biggest Decrease": popularity.top_mover(recent, largest=False),
        "Top Authors 7 Days": sales.top_authors(window, books, day, days, TOP_AUTHORS),
    }


def sheet_folder(name: str) -> str:
    """File-system-safe folder name of a sheet."""
    return "".join(ch.lower() if ch.isalnum() else "_" for ch in name)


def write_report(spark: SparkSession, report: dict[str, DataFrame], root: str, day: date | str,
                 fmt: str = "parquet", parallel: bool = True) -> DataFrame:
    """Save each sheet as its own table under ``root/report_date=<day>/``, replacing an earlier report.

    The sheets are independent small jobs, so they are submitted together from
    a few threads and run side by side on the cluster. Returns one row per
    sheet with the rows written, counted from the saved tables.
    """
    base = f"{root.rstrip('/')}/report_date={day}"
    targets = {name: f"{base}/{sheet_folder(name)}" for name in report}

    def save(name: str) -> None:
        report[name].write.format(fmt).mode("overwrite").save(targets[name])

    if parallel:
        with ThreadPoolExecutor(max_workers=len(report)) as pool:
            for future in [pool.submit(save, name) for name in report]:
                future.result()
    else:
        for name in report:
            save(name)
    counts = [spark.read.format(fmt).load(targets[name]).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("sheet"), "rows") for name in report]
    return reduce(DataFrame.unionByName, counts)


def daily_eod_report(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                     out_root: str | None = None) -> DataFrame:
    """Build and save the end-of-day report; returns the rows per saved sheet."""
    prepare_session(spark)
    shared_dir(spark)
    report = daily_report(read_named(spark, tables_dir, "sales_items"), read_named(spark, tables_dir, "books"),
                          read_named(spark, tables_dir, "books_history"), day, share_movers=True)
    return write_report(spark, report, out_root or new_run_dir(spark, "daily_eod_report"), day)


def reissue_reports(spark: SparkSession, events: DataFrame, books: DataFrame, root: str, work: str) -> DataFrame:
    """Save anew, under ``root``, exactly the sheets that late events have changed, and return what changed in each.

    ``work`` is an unused folder for the sheets of all dates, which are computed together.
    """
    lines = item_lines(explode_items(filter_event_type(events, PURCHASE), "ingest_ts"), "ingest_ts")
    changes, fresh = [], {}
    for name, sheet in reissue.sheets_before_and_after(lines, books, TRAILING_DAYS, TOP_BOOKS, TOP_AUTHORS).items():
        path = f"{work}/{sheet_folder(name)}"
        sheet.write.parquet(path)
        stored = spark.read.schema(sheet.schema).parquet(path)
        fresh[name] = stored.where("NOT saved").drop("saved")
        changes.append(reissue.changed_rows(stored).select("report_date", F.lit(name).alias("sheet"), "removed_rows", "added_rows"))
    changed = reduce(DataFrame.unionByName, changes)
    listed: dict[date, dict[str, DataFrame]] = {}
    for row in changed.select("report_date", "sheet").collect():  # four rows per date at most
        day = row["report_date"]
        listed.setdefault(day, {})[row["sheet"]] = on_date(fresh[row["sheet"]], day, "report_date").drop("report_date")
    for day, sheets in listed.items():
        write_report(spark, sheets, root, day)
    return changed


def reissue_late_reports(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Which saved end-of-day reports late events have made wrong; those sheets are saved anew."""
    prepare_session(spark)
    run = new_run_dir(spark, "reissue_late_reports")
    return reissue_reports(spark, read_named(spark, tables_dir, "store_events"), read_named(spark, tables_dir, "books"),
                           out_root or f"{run}/reports", f"{run}/sheets")


def top_books_from_messages(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                            k: int = TOP_BOOKS) -> DataFrame:
    """Metric three computed straight from the raw topic messages.

    Messages are parsed into Bronze rows, refined into sales lines and ranked,
    all in one plan whose only shuffle is the aggregation; useful to check the
    report against the landed topic when the Silver table is in doubt.
    """
    prepare_session(spark)
    messages = read_named(spark, tables_dir, "event_messages")
    return sales.top_books(silver_sales(bronze_events(messages)), day, k)


def store_returns_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned units over sold units per store and business date."""
    prepare_session(spark)
    return sales.returns_rate(read_named(spark, tables_dir, "sales_items"),
                              read_named(spark, tables_dir, "returns_items"))


STORE_RETURNS_RATE_SQL = """
WITH s AS (SELECT store_id, business_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_sold
           FROM sales_items GROUP BY ALL),
     r AS (SELECT store_id, business_date, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units_returned
           FROM returns_items GROUP BY ALL)
SELECT coalesce(s.store_id, r.store_id) AS store_id, coalesce(s.business_date, r.business_date) AS business_date,
       coalesce(units_sold, 0) AS units_sold, coalesce(units_returned, 0) AS units_returned,
       CASE WHEN units_sold > 0 THEN coalesce(units_returned, 0) / units_sold END AS return_rate
FROM s FULL OUTER JOIN r ON s.store_id IS NOT DISTINCT FROM r.store_id
                        AND s.business_date IS NOT DISTINCT FROM r.business_date
ORDER BY business_date NULLS LAST, store_id NULLS LAST
"""


def genre_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each genre's gross revenue and share of the day's revenue, per business date."""
    prepare_session(spark)
    return sales.genre_revenue_share(read_named(spark, tables_dir, "sales_items"))


GENRE_REVENUE_SHARE_SQL = """
WITH g AS (SELECT business_date, genre, coalesce(sum(line_total), 0.0) AS revenue
           FROM sales_items GROUP BY business_date, genre)
SELECT business_date, genre, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY business_date) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY business_date) END AS share
FROM g ORDER BY business_date NULLS LAST, genre NULLS LAST
"""


def write_sales_summary(sales_df: DataFrame, path: str, days: list[date] | None = None) -> None:
    """Refresh the daily sales summary at ``path`` (partitioned by business date).

    With ``days`` only those dates are recomputed and replaced (e.g. after the
    Silver stream caught up on a day); otherwise every date present is.
    """
    lines = sales_df.where(F.col("business_date").isin(list(days))) if days else sales_df
    write_partitions(sales.daily_sales_summary(lines), path, "business_date", rebalance=True)


def daily_sales_summary(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Build the daily sales summary from Silver sales and return the saved table."""
    prepare_session(spark)
    target = out or f"{new_run_dir(spark, 'daily_sales_summary')}/sales_summary"
    write_sales_summary(read_named(spark, tables_dir, "sales_items"), target)
    return read_sales_summary(spark, target)


def read_sales_summary(spark: SparkSession, path: str) -> DataFrame:
    """The saved summary with its declared column order."""
    return read_table(spark, path, SALES_SUMMARY).select(*SALES_SUMMARY.fieldNames())


DAILY_SALES_SUMMARY_SQL = """
SELECT business_date, store_id, isbn, title, CAST(sum(quantity) AS BIGINT) AS quantity,
       sum(line_total) AS line_total, count(*) AS lines
FROM sales_items GROUP BY business_date, store_id, isbn, title
"""


def classic_books_sales(spark: SparkSession, tables_dir: str, day: date = REPORT_DATE,
                        days: int = TRAILING_DAYS) -> DataFrame:
    """Units and revenue of classic versus other books over the trailing window ending on ``day``."""
    prepare_session(spark)
    return sales.classic_sales(read_named(spark, tables_dir, "sales_items"),
                               read_named(spark, tables_dir, "books"), day, days)


CLASSIC_BOOKS_SALES_SQL = """
SELECT b.is_classic, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS total_quantity,
       coalesce(sum(s.line_total), 0.0) AS total_revenue
FROM sales_items s LEFT JOIN books b ON s.isbn = b.isbn
WHERE s.business_date BETWEEN DATE '2026-03-10' - INTERVAL 7 DAY AND DATE '2026-03-10'
GROUP BY b.is_classic ORDER BY b.is_classic NULLS LAST
"""


def weekly_store_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per store and ISO week, with the change from the previous week."""
    return sales.weekly_store_trend(read_named(spark, tables_dir, "sales_items"))


WEEKLY_STORE_TREND_SQL = """
WITH w AS (SELECT store_id, isoyear(business_date) AS y, week(business_date) AS w,
                  date_trunc('week', business_date) AS monday, coalesce(sum(line_total), 0.0) AS total
           FROM sales_items GROUP BY ALL)
SELECT a.store_id, CAST(a.y AS INTEGER) AS iso_year, CAST(a.w AS INTEGER) AS iso_week, a.total AS total_sales,
       a.total - b.total AS change
FROM w a LEFT JOIN w b ON a.store_id IS NOT DISTINCT FROM b.store_id AND b.monday = a.monday - INTERVAL 7 DAY
"""
