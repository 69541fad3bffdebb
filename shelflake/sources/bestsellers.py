"""Landed bestseller-list documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators.catalog import bestseller_entries
from shelflake.schemas import BESTSELLER_LISTS


def read_bestseller_lists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read fetched list documents (one per row or one JSON document per line) with the declared schema."""
    reader = spark.read.schema(BESTSELLER_LISTS)
    if fmt == "json":
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_bestseller_entries(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read list documents and flatten them into one row per list entry."""
    return bestseller_entries(read_bestseller_lists(spark, path, fmt))
