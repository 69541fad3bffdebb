"""Bestseller documents to catalog rows, and the catalog upsert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.catalog import (
    base_popularity, map_genre, real_world_popularity, resolve_price,
)
from shelflake.functions.text import clean_text, normalize_title, strip_edges
from shelflake.operators.sales import money_sum, units_sum
from shelflake.schemas import BOOKS_COLUMNS

ENTRY_COLUMNS = ["list_name", "list_pos", "entry_pos", "primary_isbn13", "title", "author",
                 "price", "rank", "weeks_on_list"]
# Columns an upsert refreshes on a book that is already in the catalog.
REFRESHED = ["title", "author", "genre", "price", "base_popularity", "real_world_popularity"]
# Columns an upsert never touches on an existing book.
KEPT = ["is_classic", "sales_popularity"]


def bestseller_entries(lists: DataFrame) -> DataFrame:
    """One row per entry of every fetched list, with its 0-based position in the list.

    Documents with null results or null or empty books give no row. Values are
    copied exactly.
    """
    exploded = lists.where(F.col("results.books").isNotNull()).select(
        "list_name", "list_pos", F.posexplode("results.books").alias("entry_pos", "b"))
    b = F.col("b")
    return exploded.select(
        "list_name", "list_pos", F.col("entry_pos").cast("int").alias("entry_pos"),
        b["primary_isbn13"].alias("primary_isbn13"), b["title"].alias("title"),
        b["author"].alias("author"), b["price"].alias("price"), b["rank"].alias("rank"),
        b["weeks_on_list"].alias("weeks_on_list"))


def normalize_catalog(entries: DataFrame, day: date | str) -> DataFrame:
    """Turn list entries into catalog rows for ``day``.

    Entries without an ISBN are dropped; title and author are cleaned, the
    genre comes from the list name, a missing price falls back to the genre's
    band, and the two list-driven popularity scores are derived from rank and
    weeks on the list.
    """
    genre = map_genre(F.col("list_name"))
    isbn = F.col("primary_isbn13")
    return (entries.where(isbn.isNotNull() & (isbn != F.lit("")))
            .withColumn("genre", genre)
            .select(
                "list_pos", "entry_pos", isbn.alias("isbn"),
                normalize_title(F.col("title")).alias("title"),
                clean_text(F.col("author")).alias("author"),
                "genre",
                resolve_price(F.col("price"), F.col("genre"), isbn).alias("price"),
                F.lit(False).alias("is_classic"),
                base_popularity(F.col("rank")).alias("base_popularity"),
                real_world_popularity(F.col("weeks_on_list")).alias("real_world_popularity"),
                F.lit(0.0).alias("sales_popularity"),
                F.lit(day).cast("date").alias("last_updated")))


def latest_entry_per_isbn(entries: DataFrame) -> DataFrame:
    """For each ISBN keep the entry of the latest list, then the latest position.

    ``max_by`` keeps one candidate per ISBN inside each task before the shuffle,
    so an ISBN that sits on every list costs no more than one that does not.
    """
    payload = F.struct(*[F.col(c) for c in BOOKS_COLUMNS if c != "isbn"])
    order = F.struct("list_pos", "entry_pos")
    return (entries.groupBy("isbn").agg(F.max_by(payload, order).alias("w"))
            .select("isbn", "w.*"))


def upsert_catalog(books: DataFrame, entries: DataFrame) -> DataFrame:
    """Insert new ISBNs and refresh listed ones; keep sales score and classic flag; delete nothing.

    ``entries`` are normalised catalog rows, possibly repeating an ISBN. ISBNs
    match as exact strings. With no entries the result equals ``books``.
    """
    winners = latest_entry_per_isbn(entries).alias("n")
    current = books.alias("o")
    matched = F.col("n.isbn").isNotNull()
    existing = F.col("o.isbn").isNotNull()
    cols = [F.coalesce(F.col("o.isbn"), F.col("n.isbn")).alias("isbn")]
    for c in BOOKS_COLUMNS[1:]:
        if c in REFRESHED or c == "last_updated":
            cols.append(F.when(matched, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
        else:
            cols.append(F.when(existing, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c))
    return current.join(winners, F.col("o.isbn") == F.col("n.isbn"), "full_outer").select(*cols)


INSERT, UPDATE, DELETE = "insert", "update", "delete"


def catalog_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """What turns one catalog snapshot into another, one record per ISBN that differs.

    ``changed_columns`` names the columns an update changes; the other columns hold
    the newer values, all null for a delete. Nulls equal each other.
    """
    old, new = older.alias("o"), newer.alias("n")
    values = BOOKS_COLUMNS[1:]
    differing = F.array_compact(F.array(*(F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in values)))
    inserted, deleted = F.col("o.isbn").isNull(), F.col("n.isbn").isNull()
    changed = F.when(inserted | deleted, F.array().cast("array<string>")).otherwise(differing)
    change = F.when(inserted, F.lit(INSERT)).when(deleted, F.lit(DELETE)).otherwise(F.lit(UPDATE))
    return (old.join(new, F.col("o.isbn") == F.col("n.isbn"), "full_outer")
            .select(F.coalesce("o.isbn", "n.isbn").alias("isbn"), change.alias("change"), changed.alias("changed_columns"),
                    *(F.col(f"n.{c}").alias(c) for c in values))
            .where((F.col("change") != UPDATE) | (F.size("changed_columns") > 0)))


def apply_catalog_changes(books: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the older snapshot brought up to date; applying the changes again changes nothing."""
    kept = books.join(changes, "isbn", "left_anti")
    return kept.select(*BOOKS_COLUMNS).unionByName(changes.where(F.col("change") != DELETE).select(*BOOKS_COLUMNS))


def missing_books(sales: DataFrame, books: DataFrame) -> DataFrame:
    """A draft catalog entry for every ISBN that was sold but is not in ``books``.

    Title and genre are the most frequent ones, ties going to the first in order; the price is the newest.
    Lines are added up per ISBN, title and genre before anything else, so best-sellers cost a few rows.
    """
    line = F.when(F.col("unit_price").isNotNull(), F.struct("event_ts", "unit_price"))
    spellings = (sales.where((F.col("isbn") != "")).join(books.select("isbn"), "isbn", "left_anti")
                 .groupBy("isbn", strip_edges(F.col("title")).alias("title"), "genre")
                 .agg(F.count(F.lit(1)).alias("lines"), units_sum("quantity").alias("units"),
                      money_sum("line_total").alias("total_sales"), F.max(line).alias("latest"),
                      F.min("business_date").alias("first_sold")))

    def usual(column: str) -> DataFrame:
        counts = spellings.where(F.col(column) != "").groupBy("isbn", column).agg(F.sum("lines").alias("lines"))
        return counts.groupBy("isbn").agg(F.min(F.struct(-F.col("lines"), column))[column].alias(column))

    totals = spellings.groupBy("isbn").agg(
        F.max("latest")["unit_price"].alias("price"), F.sum("units").alias("units"),
        F.sum("total_sales").alias("total_sales"), F.min("first_sold").alias("first_sold"))
    return (totals.join(usual("title"), "isbn", "left").join(usual("genre"), "isbn", "left")
            .select("isbn", "title", "genre", "price", "units", "total_sales", "first_sold"))
