"""Few large files for dates that no longer change, without touching the table that streams write and read.

Compacted copies lie in a folder of their own, with an index that says which files of the
table each copy stands for. Readers take the copy while the date still has exactly those files,
and the table's own files otherwise. So a late event, an interrupted run or a running
stream never hides or repeats a row: a date that changed is simply read as it is until it is compacted again.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.schemas import STORE_EVENTS
from shelflake.sources.tables import read_table

FILE_BYTES = 128 << 20
INDEX = "business_date date, source string, folder string"


def files_per_date(table: DataFrame) -> dict[date | None, list[str]]:
    """The data files that ``table`` reads, by business date."""
    found: dict[date | None, list[str]] = {}
    for path in table.inputFiles():
        day = re.search(r"/business_date=([^/]+)/", path)[1]
        found.setdefault(None if day.startswith("__HIVE") else date.fromisoformat(day), []).append(path)
    return found


def _names(files: list[str]) -> str:
    """A digest of the files' names, which are never used twice."""
    return hashlib.sha256("\n".join(sorted(f.rsplit("/", 1)[1] for f in files)).encode()).hexdigest()


def _copies(spark: SparkSession, copies: str, table: DataFrame) -> dict[date, str]:
    """The folder of each date's copy, for the dates whose files are still those that were copied."""
    index = read_table(spark, f"{copies}/index", spark.createDataFrame([], INDEX).schema, missing_ok=True)
    now = {day: _names(files) for day, files in files_per_date(table).items()}
    return {r["business_date"]: r["folder"] for r in index.collect() if now.get(r["business_date"]) == r["source"]}


def _parts(spark: SparkSession, table_path: str, copies: str) -> tuple[DataFrame, DataFrame | None, list[date]]:
    """The table, the valid copies of closed dates, and those dates."""
    table = read_table(spark, table_path, STORE_EVENTS)
    folders = _copies(spark, copies, table)
    paths = [f"{copies}/files/{folder}/business_date={day}" for day, folder in folders.items()]
    copied = spark.read.schema(STORE_EVENTS).option("basePath", f"{copies}/files").parquet(*paths) if paths else None
    return table, copied, list(folders)


def read_compacted(spark: SparkSession, table_path: str, copies: str) -> DataFrame:
    """The Bronze table at ``table_path``, with the dates that have a valid copy read from there."""
    table, copied, days = _parts(spark, table_path, copies)
    if copied is None:
        return table
    day = F.col("business_date")
    return table.where(day.isNull() | ~day.isin(days)).unionByName(copied.select(*table.columns))


def _files_in_use(spark: SparkSession, table_path: str, copies: str) -> dict[date | None, int]:
    """How many files ``read_compacted`` reads for each date."""
    table, copied, _ = _parts(spark, table_path, copies)
    files = files_per_date(table) | (files_per_date(copied) if copied is not None else {})
    return {day: len(names) for day, names in files.items()}


def _row_digest(table: DataFrame) -> Column:
    """A number that depends on every value of a row, nulls and microseconds included."""
    as_text = F.to_json(F.struct(*sorted(table.columns)), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return F.xxhash64(as_text).cast("decimal(38,0)")


def _contents(table: DataFrame) -> dict[date, tuple]:
    """The number of rows of each date and the sum of their digests, which the order of rows doesn't change."""
    sums = table.groupBy("business_date").agg(F.count(F.lit(1)).alias("rows"), F.sum(_row_digest(table)).alias("digest"))
    return {r["business_date"]: (r["rows"], r["digest"]) for r in sums.collect()}


def compact_closed_dates(spark: SparkSession, table_path: str, last_closed: date, copies: str,
                         file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy each date up to ``last_closed`` into files of about ``file_bytes``, and report rows and files per date.

    A date gets into the index, and its old files out of use, only after its copy is found to hold
    the same rows. Dates with one file or a valid copy are left alone, so a rerun changes nothing.
    ``files_before`` and ``files_after`` count the files that ``read_compacted`` uses.
    """
    before = _files_in_use(spark, table_path, copies)
    table = read_table(spark, table_path, STORE_EVENTS)
    sources, valid = files_per_date(table), _copies(spark, copies, table)
    open_dates = [d for d, files in sources.items() if d and d <= last_closed and d not in valid and len(files) > 1]
    if open_dates:
        chosen = table.where(F.col("business_date").isin(open_dates))
        sizes = (chosen.select("business_date", "_metadata.file_path", "_metadata.file_size").distinct()
                 .groupBy("business_date").agg(F.sum("file_size").alias("size")).collect())
        wanted = {r["business_date"]: ceil(r["size"] / file_bytes) for r in sizes}
        first, total = {}, 0
        for day, number in wanted.items():
            first[day], total = total, total + number
        places = spark.createDataFrame([(d, first[d], wanted[d]) for d in wanted], "business_date date, first int, files int")
        place = (F.col("first") + F.pmod(F.xxhash64("kafka_offset", "timestamp", "customer_id"), F.col("files"))).cast("int")
        folder = f"run={uuid.uuid4().hex}"
        (chosen.join(F.broadcast(places), "business_date").repartitionById(max(1, total), place).select(*table.columns)
         .write.partitionBy("business_date").parquet(f"{copies}/files/{folder}"))
        if _contents(chosen) != _contents(read_table(spark, f"{copies}/files/{folder}", STORE_EVENTS)):
            raise RuntimeError(f"the copies in {copies}/files/{folder} do not hold the same rows as {table_path}")
        (spark.createDataFrame([(d, _names(sources[d]), folder) for d in wanted], INDEX).coalesce(1)
         .write.mode("append").parquet(f"{copies}/index"))
    after = _files_in_use(spark, table_path, copies)
    files = spark.createDataFrame([(d, before.get(d, 0), after[d]) for d in after],
                                  "day date, files_before long, files_after long")
    rows = read_compacted(spark, table_path, copies).groupBy("business_date").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(F.broadcast(files), F.col("business_date").eqNullSafe(F.col("day"))).drop("day")
