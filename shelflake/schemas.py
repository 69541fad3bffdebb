"""Declared schemas of every table. Readers apply them; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
])

# The JSON payload of one store event, as published on the topic.
EVENT_PAYLOAD = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("loyalty_member", T.BooleanType()),
])

# Messages as a Kafka source delivers them.
EVENT_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Bronze: the payload plus ingest bookkeeping; partitioned by business_date.
STORE_EVENTS = T.StructType(EVENT_PAYLOAD.fields + [
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("business_date", T.DateType()),
])

# Each event once: the payload with its time and date; partitioned by business_date.
UNIQUE_EVENTS = T.StructType(EVENT_PAYLOAD.fields + STORE_EVENTS.fields[-2:])

# Changes of the current stock, one partition per micro-batch.
CURRENT_STOCK = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("balance", T.LongType()),
    T.StructField("last_event_ts", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# Silver sales and returns lines; partitioned by business_date.
SILVER_LINES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("business_date", T.DateType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("line_total", T.DoubleType()),
])

BOOKS = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("is_classic", T.BooleanType()),
    T.StructField("base_popularity", T.DoubleType()),
    T.StructField("real_world_popularity", T.DoubleType()),
    T.StructField("sales_popularity", T.DoubleType()),
    T.StructField("last_updated", T.DateType()),
])

BOOKS_HISTORY = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("base_popularity", T.DoubleType()),
    T.StructField("real_world_popularity", T.DoubleType()),
    T.StructField("sales_popularity", T.DoubleType()),
    T.StructField("snapshot_date", T.DateType()),
])

BESTSELLER_BOOK = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("weeks_on_list", T.IntegerType()),
    T.StructField("primary_isbn10", T.StringType()),
    T.StructField("primary_isbn13", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
])

# One fetched bestseller-list document per row.
BESTSELLER_LISTS = T.StructType([
    T.StructField("list_name", T.StringType()),
    T.StructField("list_pos", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("num_results", T.IntegerType()),
    T.StructField("results", T.StructType([
        T.StructField("list_name", T.StringType()),
        T.StructField("bestsellers_date", T.StringType()),
        T.StructField("published_date", T.StringType()),
        T.StructField("books", T.ArrayType(BESTSELLER_BOOK)),
    ])),
])

# Gold: units and revenue per business date, store, ISBN and title.
SALES_SUMMARY = T.StructType([
    T.StructField("business_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("line_total", T.DoubleType()),
    T.StructField("lines", T.LongType()),
])

TABLES = {
    "event_messages": EVENT_MESSAGES,
    "store_events": STORE_EVENTS,
    "sales_items": SILVER_LINES,
    "returns_items": SILVER_LINES,
    "books": BOOKS,
    "books_history": BOOKS_HISTORY,
    "bestseller_lists": BESTSELLER_LISTS,
}

SILVER_COLUMNS = SILVER_LINES.fieldNames()
BOOKS_COLUMNS = BOOKS.fieldNames()
HISTORY_COLUMNS = BOOKS_HISTORY.fieldNames()
