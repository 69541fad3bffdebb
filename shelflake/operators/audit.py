"""Table checks: shapes, per-file row counts, ingest batches, basket statistics and totals."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.basket import basket_is_checkable, basket_total, basket_units, total_differs
from shelflake.operators.events import PURCHASE, filter_event_type
from shelflake.sources.tables import on_date


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """One row: the table name, its row count and its number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns"))


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_shape`` of several tables, one row each."""
    return reduce(DataFrame.unionByName, [table_shape(n, df) for n, df in tables.items()])


def file_row_counts(table: DataFrame, day: date | str | None = None) -> DataFrame:
    """Rows per data file of a table scan (one business date when ``day`` is given), with the total.

    Files without rows do not appear. The total is a scalar subquery over the
    same scan. Only file metadata is read, no data columns.
    """
    if day is not None:
        table = on_date(table, day)
    per_file = table.select(F.col("_metadata.file_path").alias("file")).groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"))
    total = table.agg(F.count(F.lit(1))).scalar()
    return per_file.withColumn("total_rows", total).orderBy("file")


def ingest_audit(bronze: DataFrame, n: int = 10) -> DataFrame:
    """What the latest ``n`` micro-batches loaded: rows and offset range per ``ingest_ts``."""
    return (bronze.groupBy("ingest_ts")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("kafka_offset").alias("min_offset"),
                 F.max("kafka_offset").alias("max_offset"))
            .orderBy(F.col("ingest_ts").desc())
            .limit(n))


STATISTICS = ("count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max")
QUARTILES = (0.25, 0.5, 0.75)


def basket_stats(bronze: DataFrame, day: date | str) -> DataFrame:
    """Summary of units per purchase on one date, one row per statistic.

    Quartile ``q`` is the sorted value at 0-based position
    ``floor((count - 1) * q + 0.5)``. The work runs on a histogram of basket
    sizes (one row per distinct size), so the single ordered pass over it is
    tiny whatever the number of purchases. Mean and deviation use exact
    integer sums.
    """
    units = filter_event_type(on_date(bronze, day), PURCHASE).select(basket_units(F.col("items")).alias("u"))
    hist = units.groupBy("u").agg(F.count(F.lit(1)).alias("c"))
    known = F.when(F.col("u").isNotNull(), F.col("c")).otherwise(F.lit(0))
    ordered = Window.orderBy(F.col("u").asc_nulls_first()).rowsBetween(Window.unboundedPreceding,
                                                                      Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hist = hist.withColumn("cum", F.sum(known).over(ordered)).withColumn("n", F.sum(known).over(everything))

    n = F.coalesce(F.max("n"), F.lit(0)).cast("bigint")
    s1 = F.sum(F.col("u").cast("decimal(38,0)") * F.col("c"))
    s2 = F.sum(F.col("u").cast("decimal(38,0)") * F.col("u") * F.col("c"))
    idx = {q: F.floor((F.col("n") - 1) * F.lit(q) + F.lit(0.5)) for q in QUARTILES}
    quart = {q: F.min(F.when(F.col("u").isNotNull() & (F.col("cum") > idx[q]), F.col("u")))
             for q in QUARTILES}
    summary = hist.agg(
        n.alias("count"),
        F.coalesce(F.sum(F.when(F.col("u").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("null_count"),
        (s1.cast("double") / n).alias("mean"),
        F.when(n >= 2, F.sqrt((n * s2 - s1 * s1).cast("double") / (n.cast("double") * (n - 1)))).alias("std"),
        F.min("u").alias("min"),
        *[quart[q].alias(f"q{int(q * 100)}") for q in QUARTILES],
        F.max("u").alias("max"),
    )
    mean = F.when(F.col("count") > 0, F.col("mean"))
    values = [F.col("count"), F.col("null_count"), mean, F.col("std"), F.col("min"),
              F.col("q25"), F.col("q50"), F.col("q75"), F.col("max")]
    rows = F.array(*[F.struct(F.lit(name).alias("statistic"), v.cast("double").alias("units_sold"))
                     for name, v in zip(STATISTICS, values)])
    return summary.select(F.inline(rows))


def basket_total_mismatches(bronze: DataFrame) -> DataFrame:
    """Events whose stated total, to the cent, differs from the total recomputed from their items.

    Rows with a null total or basket, or an item lacking price or quantity, are
    not checked. Every event type is checked and repeats are kept.
    """
    return (bronze.where(basket_is_checkable(F.col("items"), F.col("total_amount")))
            .where(total_differs(F.col("items"), F.col("total_amount")))
            .select("kafka_offset", "event_type", "business_date", "total_amount",
                    basket_total(F.col("items")).alias("expected_total")))


def arrival_lag(bronze: DataFrame) -> DataFrame:
    """How late events reach Bronze, per business date.

    For every non-null business date: the events with that date, how many of
    them were ingested on a later UTC date than they happened, and the mean and
    largest ingest delay in seconds. Sizes the Silver trigger and tells how
    long a day's report keeps changing.
    """
    timed = bronze.where(F.col("event_ts").isNotNull())
    lag = (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / F.lit(1_000_000.0)
    ingest_day = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / F.lit(86_400_000_000)).cast("int"))
    return (timed.groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(ingest_day > F.col("business_date"), True)).alias("late_events"),
                 F.avg(lag).alias("avg_lag_seconds"),
                 F.max(lag).alias("max_lag_seconds"))
            .orderBy("business_date"))


def inventory_net_change(bronze: DataFrame) -> DataFrame:
    """Net units added or removed per store and ISBN by inventory adjustments.

    Takes events typed exactly ``inventory_adjustment``, one row per item;
    items without an ISBN or quantity are counted in ``adjustments`` only.
    Partial aggregation keeps a busy store or book cheap.
    """
    items = (filter_event_type(bronze, "inventory_adjustment")
             .select("store_id", F.explode("items").alias("item"))
             .where(F.col("item").isNotNull()))
    return (items.groupBy("store_id", F.col("item.isbn").alias("isbn"))
            .agg(F.count(F.lit(1)).alias("adjustments"),
                 F.coalesce(F.sum(F.when(F.col("item.isbn").isNotNull(), F.col("item.quantity").cast("bigint"))),
                            F.lit(0).cast("bigint"))
                 .alias("net_units")))


def latest_price_updates(bronze: DataFrame) -> DataFrame:
    """The newest price announced for each ISBN by ``price_update`` events.

    Only items with an ISBN and a price, on events with a readable time, take
    part; the latest event time wins, ties to the higher price. ``max_by`` keeps
    one candidate per ISBN inside each task before the shuffle.
    """
    items = (filter_event_type(bronze, "price_update").where(F.col("event_ts").isNotNull())
             .select("event_ts", F.explode("items").alias("item"))
             .where(F.col("item.isbn").isNotNull() & F.col("item.price").isNotNull()))
    return (items.groupBy(F.col("item.isbn").alias("isbn"))
            .agg(F.max_by(F.struct(F.col("item.price").alias("price"), F.col("event_ts").alias("updated_at")),
                          F.struct("event_ts", F.col("item.price"))).alias("w"),
                 F.count(F.lit(1)).alias("updates"))
            .select("isbn", "w.price", "w.updated_at", "updates"))
