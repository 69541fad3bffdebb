"""Parallel reads of catalog tables from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def string_range_predicates(column: str, boundaries: list[str]) -> list[str]:
    """WHERE clauses that split a string key into disjoint ranges covering every row.

    ``boundaries`` must be sorted. The clauses are ``column < b1``,
    ``b1 <= column < b2``, ..., ``column >= bn`` and ``column IS NULL``, so
    each row falls in exactly one range and none is read twice.
    """
    if list(boundaries) != sorted(set(boundaries)):
        raise ValueError("boundaries must be sorted and distinct")
    if not boundaries:
        return [f"{column} IS NOT NULL", f"{column} IS NULL"]
    preds = [f"{column} < {_quote(boundaries[0])}"]
    for lo, hi in zip(boundaries, boundaries[1:]):
        preds.append(f"{column} >= {_quote(lo)} AND {column} < {_quote(hi)}")
    preds.append(f"{column} >= {_quote(boundaries[-1])}")
    preds.append(f"{column} IS NULL")
    return preds


def isbn_boundaries(books: DataFrame, parts: int) -> list[str]:
    """Boundaries that split the ISBNs of a known catalog, e.g. the last one read, into ``parts`` like ranges."""
    steps = [i / parts for i in range(1, parts)]
    cuts = books.select(F.col("isbn").try_cast("long").alias("n")).agg(F.percentile_approx("n", steps)).first()[0]
    return [f"{cut:013d}" for cut in sorted(set(cuts or []))]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: T.StructType,
              key: str | None = None, boundaries: list[str] | None = None,
              properties: dict[str, str] | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` whole, split into parallel range reads over the string ``key``.

    Column types are declared (``customSchema``), so a database that stores
    ISBNs as numbers or dates as text still yields the catalog's types. Without
    ``boundaries`` the ISBN keys are read once, alone, to split them evenly.
    """
    props = {"customSchema": _ddl(schema), "fetchsize": str(fetch_size), **(properties or {})}
    if key:
        if boundaries is None:
            keys = spark.read.jdbc(url, f"(SELECT {key} AS isbn FROM {table}) AS keys", properties=properties or {})
            boundaries = isbn_boundaries(keys.select(F.col("isbn").cast("string")), 8)
        preds = string_range_predicates(key, boundaries)
        df = spark.read.jdbc(url, table, predicates=preds, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return df.select(*schema.fieldNames())
