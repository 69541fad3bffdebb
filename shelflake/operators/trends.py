"""How stores and books do over time: reach, gaps, outliers, price changes, and revenue with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.events import utc_date
from shelflake.operators.events import filter_event_type
from shelflake.operators.ledger import PRICE_UPDATE
from shelflake.operators.sales import money_sum, units_sum

# 2**14 registers: a standard error of 0.8 %, in at most 16 KB per sketch.
SKETCH_SIZE = 14
WEEK_HOURS = 168


def _days_before(days: int):
    """The ``days`` calendar dates that end on the row's own, which ``orderBy`` must give as a day number."""
    return -(days - 1), 0


def customer_sketches(events: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the customers of each store and date, to be kept instead of the events."""
    known = events.where("store_id IS NOT NULL AND customer_id IS NOT NULL AND business_date IS NOT NULL")
    return known.groupBy("store_id", "business_date").agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def distinct_customers(sketches: str | Column = "customers") -> Column:
    """The estimated number of different customers in all sketches of a group or window, each counted once."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches)).cast("double")


def customer_reach(sketches: DataFrame) -> DataFrame:
    """Per store and date: different customers of the 1, 7 and 28 dates that end on it, from saved sketches."""
    store = Window.partitionBy("store_id").orderBy(F.unix_date("business_date"))

    def reach(days: int) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg("customers").over(store.rangeBetween(*_days_before(days)))).cast("double")
    return sketches.select("store_id", "business_date", reach(1).alias("customers_day"),
                           reach(7).alias("customers_week"), reach(28).alias("customers_4_weeks"))


def sales_gaps(sales: DataFrame) -> DataFrame:
    """The stretches of dates on which a store did not sell a book that it had sold before.

    A stretch ends before the next sale or with the newest date of all sales. Sales
    are first added up per store, book and date, so a best-seller costs a row a day.
    """
    known = sales.where("store_id IS NOT NULL AND isbn IS NOT NULL AND business_date IS NOT NULL")
    daily = known.groupBy("store_id", "isbn", "business_date").agg(units_sum("quantity").alias("units"))
    book = Window.partitionBy("store_id", "isbn").orderBy(F.unix_date("business_date"))
    following = F.lead("business_date").over(book)
    end = F.coalesce(F.col("next_sold"), F.date_add(known.agg(F.max("business_date")).scalar(), 1))
    return (daily.withColumns({"next_sold": following, "units_before": F.sum("units").over(book.rangeBetween(*_days_before(7)))})
            .select("store_id", "isbn", F.col("business_date").alias("last_sold"), "next_sold",
                    (F.date_diff(end, "business_date") - 1).alias("gap_days"), "units_before").where("gap_days > 0"))


def revenue_cube(sales: DataFrame) -> DataFrame:
    """Lines, units and revenue by store, genre and week, with the subtotals of every choice of dimensions.

    The lines are added up to one row per store, genre and week before any subtotal is formed.
    """
    week = F.date_trunc("week", "business_date").cast("date")
    cells = sales.groupBy("store_id", "genre", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("lines"), units_sum("quantity").alias("units"), money_sum("line_total").alias("total_sales"))
    return cells.cube("store_id", "genre", "week_start").agg(
        (F.grouping("store_id") == 1).alias("all_stores"), (F.grouping("genre") == 1).alias("all_genres"),
        (F.grouping("week_start") == 1).alias("all_weeks"), F.sum("lines").alias("lines"), F.sum("units").alias("units"),
        F.sum("total_sales").alias("total_sales"))


def _median(values: Column) -> Column:
    """The median of an array without nulls; null for an empty one."""
    ordered, n = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def revenue_outliers(sales: DataFrame, days: int = 28, times: float = 5.0) -> DataFrame:
    """Each store's dates with the revenue usual for the weekday, and whether the date is far from it.

    Usual is the median of the same weekday within ``days``, and far is more than ``times`` the
    median distance of the dates around. Medians are not moved by the outliers themselves. Amounts are compared in cents.
    """
    cents = F.round(money_sum("line_total") * 100)
    daily = (sales.where("store_id IS NOT NULL AND business_date IS NOT NULL").groupBy("store_id", "business_date")
             .agg(cents.alias("total")).withColumn("day", F.unix_date("business_date")))
    alike = Window.partitionBy("store_id", F.col("day") % 7).orderBy("day").rangeBetween(-days, days)
    near = Window.partitionBy("store_id").orderBy("day").rangeBetween(-days, days)
    others = F.filter(F.collect_list(F.struct("day", "total")).over(alike), lambda d: d["day"] != F.col("day"))
    usual = daily.withColumn("others", others).withColumn("usual", _median(F.col("others.total")))
    apart = usual.withColumn("apart", F.abs(F.col("total") - F.col("usual")))
    spread = apart.withColumn("spread", _median(F.collect_list("apart").over(near)))
    return spread.select("store_id", "business_date", (F.col("total") / 100).alias("total_sales"),
                         (F.col("usual") / 100).alias("usual_sales"), (F.col("spread") / 100).alias("usual_deviation"),
                         F.coalesce(F.col("apart") > times * F.col("spread"), F.lit(False)).alias("is_outlier"))


def announced_prices(events: DataFrame) -> DataFrame:
    """``isbn``, ``announced_ts`` and ``price`` of every price announcement; the highest of several at one instant."""
    return (filter_event_type(events, PRICE_UPDATE).where("event_ts IS NOT NULL")
            .select(F.col("event_ts").alias("announced_ts"), F.inline("items"))
            .where("isbn IS NOT NULL AND price IS NOT NULL").groupBy("isbn", "announced_ts").agg(F.max("price").alias("price")))


def price_change_effect(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Units and revenue of each repriced book in the week before and the week after every announcement.

    A week covers whole days and parts of two. Whole days come from daily totals; only
    the sales of the days on which a week starts or ends are compared with the exact time, so
    a best-seller's sales are not repeated for every announcement near them.
    """
    hours = F.make_dt_interval(hours=F.lit(WEEK_HOURS))
    told = announced_prices(events).withColumns({
        "previous_price": F.lag("price").over(Window.partitionBy("isbn").orderBy("announced_ts")),
        "opens": F.col("announced_ts") - hours, "closes": F.col("announced_ts") + hours})
    first, middle, last = (utc_date(F.col(c)) for c in ("opens", "announced_ts", "closes"))
    edge = F.array_distinct(F.array(first, middle, last))
    days = told.select("isbn", "announced_ts", "opens", "closes", middle.alias("changed"), edge.alias("edges"),
                       F.explode(F.sequence(first, last)).alias("day"))
    sold = (sales.where("isbn IS NOT NULL AND event_ts IS NOT NULL")
            .select("isbn", "event_ts", "quantity", "line_total", utc_date(F.col("event_ts")).alias("day")))
    whole = (sold.groupBy("isbn", "day").agg(units_sum("quantity").alias("units"), money_sum("line_total").alias("revenue"))
             .join(days.where(~F.array_contains("edges", F.col("day"))), ["isbn", "day"])
             .select("isbn", "announced_ts", (F.col("day") < F.col("changed")).alias("before"), "units", "revenue"))
    parts = (sold.join(days.where(F.array_contains("edges", F.col("day"))), ["isbn", "day"])
             .where("event_ts >= opens AND event_ts < closes")
             .groupBy("isbn", "announced_ts", (F.col("event_ts") < F.col("announced_ts")).alias("before"))
             .agg(units_sum("quantity").alias("units"), money_sum("line_total").alias("revenue")))

    def total(column: str, before: bool, add) -> Column:
        return add(F.when(F.col("before") == before, F.col(column)))
    weeks = whole.unionByName(parts).groupBy("isbn", "announced_ts").agg(
        total("units", True, units_sum).alias("units_before"), total("units", False, units_sum).alias("units_after"),
        total("revenue", True, money_sum).alias("revenue_before"), total("revenue", False, money_sum).alias("revenue_after"))
    return told.join(weeks, ["isbn", "announced_ts"], "left").select(
        "isbn", "announced_ts", "previous_price", F.col("price").alias("new_price"),
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("units_before", "units_after")),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("revenue_before", "revenue_after")))
