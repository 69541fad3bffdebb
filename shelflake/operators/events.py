"""From raw topic messages to Bronze events and Silver sales and returns lines.

Every step is narrow (no shuffle), so the same functions serve the streaming
jobs and the batch backfills.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflake.functions.events import (
    ISO_LOCAL_PATTERN, is_json_object, parse_event_time, parse_payload, payload_fields, utc_date,
)
from shelflake.schemas import EVENT_PAYLOAD, STORE_EVENTS, UNIQUE_EVENTS

PURCHASE = "purchase"
RETURN = "return"
SALE_LINE = "sale"
RETURN_LINE = "return"

BRONZE_COLUMNS = STORE_EVENTS.fieldNames()


def decode_once(decoded: Column) -> Column:
    """Emit a decoded struct as column ``data`` so that it is computed once per row.

    The struct leaves through a one-row generator. Later filters on decoded
    fields then stay above the decoding instead of being moved below it with
    the decoding copied into the predicate, which would parse every message
    several times.
    """
    return F.inline_outer(F.array(F.struct(decoded.alias("data"))))


def parse_events(raw: DataFrame) -> DataFrame:
    """Decode each message's JSON payload into typed columns and keep its offset.

    Every message gives exactly one row; a message without a readable payload
    gives a row whose payload fields are all null.
    """
    decoded = raw.select(decode_once(parse_payload(F.col("value"), EVENT_PAYLOAD)), "value",
                         F.col("offset").alias("kafka_offset"))
    return decoded.select(*payload_fields(F.col("data"), F.col("value"), EVENT_PAYLOAD), "kafka_offset")


def enrich_events(parsed: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Add ``ingest_ts`` (the batch's processing time), ``event_ts`` and ``business_date``.

    ``event_ts`` is the payload timestamp read as UTC; ``business_date`` is its
    date, so late events land in the partition of the day they happened.
    """
    event_ts = parse_event_time(F.col("timestamp"))
    return (parsed
            .withColumn("ingest_ts", ingest_ts if ingest_ts is not None else F.current_timestamp())
            .withColumn("event_ts", event_ts)
            .withColumn("business_date", utc_date(F.col("event_ts"))))


def bronze_events(raw: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Raw messages (``value``, ``offset``) to Bronze rows."""
    return enrich_events(parse_events(raw), ingest_ts).select(*BRONZE_COLUMNS)


def payload_digest() -> Column:
    """A digest that two events share exactly when all their payload columns are equal, nulls included."""
    # Adding 0.0 turns a negative zero into the zero it is equal to.
    items = F.transform("items", lambda item: F.when(item.isNotNull(), item.withField("price", item["price"] + F.lit(0.0))))
    columns = {"items": items, "total_amount": F.col("total_amount") + F.lit(0.0)}
    return F.unhex(F.sha2(F.to_json(F.struct(*(columns.get(c, F.col(c)).alias(c) for c in EVENT_PAYLOAD.fieldNames()))), 256))


def unique_events(bronze: DataFrame) -> DataFrame:
    """Each event once: rows with equal payloads are one event; rows without any payload are none.

    On a stream the digests of all events seen so far are its state, without an age limit.
    """
    empty = F.coalesce(*(F.col(c).cast("string") if c != "items" else F.to_json(c) for c in EVENT_PAYLOAD.fieldNames())).isNull()
    return (bronze.where(~empty).select(*UNIQUE_EVENTS.fieldNames(), payload_digest().alias("digest"))
            .dropDuplicates(["digest"]).drop("digest"))


def filter_event_type(events: DataFrame, kind: str) -> DataFrame:
    """Keep events whose type equals ``kind`` exactly (case-sensitive)."""
    return events.where(F.col("event_type") == F.lit(kind))


_EVENT_COLUMNS = ("store_id", "customer_id", "business_date", "event_ts")


def explode_items(events: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per basket item; a null or empty basket gives one row with a null item.

    ``keep`` names extra leading columns to carry along.
    """
    return events.select(*keep, *_EVENT_COLUMNS, F.explode_outer("items").alias("item"))


def item_lines(items: DataFrame, *keep: str) -> DataFrame:
    """Project exploded items to Silver columns; ``line_total`` is unrounded."""
    item = F.col("item")
    return items.select(
        *keep, *_EVENT_COLUMNS,
        item["isbn"].alias("isbn"), item["title"].alias("title"), item["genre"].alias("genre"),
        item["quantity"].alias("quantity"), item["price"].alias("unit_price"),
        (item["quantity"] * item["price"]).alias("line_total"),
    )


def silver_lines(bronze: DataFrame, kind: str) -> DataFrame:
    """Bronze events of one type to Silver lines."""
    return item_lines(explode_items(filter_event_type(bronze, kind)))


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Purchases to sales lines; repeats are kept, nothing is deduplicated."""
    return silver_lines(bronze, PURCHASE)


def silver_returns(bronze: DataFrame) -> DataFrame:
    """Returns to return lines; amounts stay positive."""
    return silver_lines(bronze, RETURN)


def silver_both(bronze: DataFrame) -> DataFrame:
    """Sales and return lines from one Bronze scan, tagged ``sale`` or ``return``."""
    kind = F.col("event_type")
    kept = bronze.where(kind.isin(PURCHASE, RETURN))
    line_kind = F.when(kind == F.lit(PURCHASE), F.lit(SALE_LINE)).otherwise(F.lit(RETURN_LINE))
    return item_lines(explode_items(kept, line_kind.alias("line_kind")), "line_kind")


TIMESTAMP_ONLY = T.StructType([EVENT_PAYLOAD["timestamp"]])
NO_PAYLOAD = "no_payload"
BAD_TIMESTAMP = "bad_timestamp"


def unparseable_messages(raw: DataFrame) -> DataFrame:
    """Messages that carry no usable event, with the reason.

    ``no_payload``: the value is null, empty, not UTF-8 or not one well-formed
    JSON object. ``bad_timestamp``: an object whose ``timestamp`` is missing,
    null or not a real ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` date-time.
    """
    probed = raw.select("partition", "offset", "value", decode_once(parse_payload(F.col("value"), TIMESTAMP_ONLY)))
    ts_text = payload_fields(F.col("data"), F.col("value"), TIMESTAMP_ONLY)[0]
    ts_ok = ts_text.isNotNull() & ts_text.rlike(ISO_LOCAL_PATTERN) & parse_event_time(ts_text).isNotNull()
    reason = (F.when(~is_json_object(F.col("data")), F.lit(NO_PAYLOAD))
              .when(~F.coalesce(ts_ok, F.lit(False)), F.lit(BAD_TIMESTAMP)))
    return (probed.select("partition", "offset", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
