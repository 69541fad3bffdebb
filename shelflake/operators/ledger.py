"""Books that must balance: Silver against Bronze, restated revenue, stock, and announced prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.events import utc_date
from shelflake.operators.events import PURCHASE, RETURN, RETURN_LINE, SALE_LINE, filter_event_type, silver_both
from shelflake.operators.sales import money_sum, units_sum
from shelflake.schemas import EVENT_PAYLOAD, SILVER_COLUMNS

ADJUSTMENT = "inventory_adjustment"
PRICE_UPDATE = "price_update"
MICROS_PER_DAY = 86_400_000_000


def reconcile_silver(bronze: DataFrame, sales_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Per line kind and date: the lines that Bronze calls for, those found, and what is missing or surplus.

    Lines match when all columns are equal, nulls included, each at most once.
    Both sides are counted per distinct line in one aggregation, without a join.
    """
    def side(lines: DataFrame, expected: int) -> DataFrame:
        return lines.select("line_kind", *SILVER_COLUMNS, F.lit(expected).alias("expected"))

    found = (sales_lines.withColumn("line_kind", F.lit(SALE_LINE)), return_lines.withColumn("line_kind", F.lit(RETURN_LINE)))
    both = side(silver_both(bronze), 1).union(side(found[0], 0)).union(side(found[1], 0))
    lines = both.groupBy("line_kind", *SILVER_COLUMNS).agg(
        F.sum("expected").alias("e"), F.sum(1 - F.col("expected")).alias("a"))
    return lines.groupBy("line_kind", "business_date").agg(
        F.sum("e").alias("expected_lines"), F.sum("a").alias("actual_lines"),
        F.sum(F.greatest(F.col("e") - F.col("a"), F.lit(0))).alias("missing_lines"),
        F.sum(F.greatest(F.col("a") - F.col("e"), F.lit(0))).alias("surplus_lines"))


def restate_revenue(bronze: DataFrame) -> DataFrame:
    """Revenue per date as known at day's end, with late events, and with repeated events counted once.

    An event is late if it was ingested after its date had ended (UTC). Events
    of one date with equal payloads are one event delivered repeatedly.
    """
    day_end = (F.unix_date("business_date").cast("long") + 1) * MICROS_PER_DAY
    late = F.coalesce(F.unix_micros("ingest_ts") >= day_end, F.lit(False))
    events = (filter_event_type(bronze, PURCHASE).where(F.col("business_date").isNotNull())
              .groupBy("business_date", *EVENT_PAYLOAD.fieldNames())
              .agg(F.count(F.lit(1)).alias("copies"), F.count_if(late).alias("late")))
    amount = F.aggregate(F.coalesce("items", F.array()), F.lit(0.0), lambda total, item: total + F.coalesce(
        item["price"] * item["quantity"], F.lit(0.0)))
    return events.withColumn("revenue", amount).groupBy("business_date").agg(
        F.sum(F.col("revenue") * (F.col("copies") - F.col("late"))).alias("reported_revenue"),
        F.sum(F.col("revenue") * F.col("copies")).alias("current_revenue"),
        money_sum("revenue").alias("corrected_revenue"),
        F.sum("late").alias("late_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows"))


def stock_balances(events: DataFrame) -> DataFrame:
    """The stock of every store and book over all ``events``, and when it last moved; works on streams too."""
    units = F.coalesce("item.quantity", F.lit(0)).cast("long")
    return (events.where(F.col("event_type").isin(PURCHASE, RETURN, ADJUSTMENT))
            .select("event_type", "store_id", "event_ts", F.explode("items").alias("item"))
            .where(F.col("item.isbn").isNotNull()).groupBy("store_id", F.col("item.isbn").alias("isbn"))
            .agg(F.sum(F.when(F.col("event_type") == PURCHASE, -units).otherwise(units)).alias("balance"),
                 F.max("event_ts").alias("last_event_ts")))


def stock_ledger(bronze: DataFrame) -> DataFrame:
    """Units sold, returned and adjusted per store, book and date, with the running balance.

    The stock before the first event counts as 0. Undated movements come
    before all dates, so the latest balance holds every movement.
    """
    moves = (bronze.where(F.col("event_type").isin(PURCHASE, RETURN, ADJUSTMENT))
             .select("event_type", "store_id", "business_date", F.explode("items").alias("item"))
             .where(F.col("item.isbn").isNotNull()))

    def units(kind: str):
        return units_sum(F.when(F.col("event_type") == kind, F.col("item.quantity")))

    daily = (moves.groupBy("store_id", F.col("item.isbn").alias("isbn"), "business_date")
             .agg(units(PURCHASE).alias("sold"), units(RETURN).alias("returned"), units(ADJUSTMENT).alias("adjusted"))
             .withColumn("net_change", F.col("returned") + F.col("adjusted") - F.col("sold")))
    so_far = Window.partitionBy("store_id", "isbn").orderBy(F.col("business_date").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("balance", F.sum("net_change").over(so_far))


def announced_price_audit(sales_lines: DataFrame, bronze: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Sales at another price than the one last announced for the book, with the revenue gained or lost.

    Announcements hold in every store from their event time on; of several at
    one instant the highest price counts. Each book's announcements are laid out per day, led by
    the one in force when the day began. Sales then meet only those of their book and
    day, so a best-seller's lines spread over its days.
    """
    sold = (sales_lines.where(F.col("isbn").isNotNull() & F.col("event_ts").isNotNull() & F.col("unit_price").isNotNull())
            .select("store_id", "customer_id", "isbn", "event_ts", "quantity", "unit_price",
                    utc_date(F.col("event_ts")).alias("day")))
    told = (filter_event_type(bronze, PRICE_UPDATE).where(F.col("event_ts").isNotNull())
            .select("event_ts", F.inline("items"))
            .where(F.col("isbn").isNotNull() & F.col("price").isNotNull())
            .groupBy("isbn", "event_ts").agg(F.max("price").alias("price"))
            .groupBy("isbn", utc_date(F.col("event_ts")).alias("day"))
            .agg(F.array_sort(F.collect_list(F.struct("event_ts", "price"))).alias("news")))
    days = told.unionByName(sold.select("isbn", "day").distinct(), allowMissingColumns=True).groupBy("isbn", "day").agg(
        F.first("news", ignorenulls=True).alias("news"))
    before = Window.partitionBy("isbn").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.last(F.element_at("news", -1), ignorenulls=True).over(before)
    in_force = (days.withColumn("opening", opening)
                .select("isbn", "day", F.array_compact(F.concat(
                    F.array("opening"), F.coalesce("news", F.array()))).alias("news"))
                .where(F.size("news") > 0))
    latest = F.try_element_at(F.filter("news", lambda n: n["event_ts"] <= F.col("event_ts")), F.lit(-1))
    gap = F.col("unit_price") - F.col("told.price")
    return (sold.join(in_force, ["isbn", "day"]).withColumn("told", latest).where(F.abs(gap) > tolerance)
            .select("store_id", "customer_id", "isbn", "event_ts", "quantity", "unit_price",
                    F.col("told.price").alias("announced_price"), F.col("told.event_ts").alias("announced_ts"),
                    (F.col("quantity") * gap).alias("revenue_gap")))
