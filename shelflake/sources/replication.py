"""Copy committed table snapshots to a second storage location by rewriting their rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.sources.tables import assert_not_input


def replicate_table(df: DataFrame, dst: str, partition_by: str | None = None,
                    fmt: str = "parquet") -> None:
    """Rewrite one table snapshot at ``dst``, replacing any earlier copy.

    Rows are read through the table's own commit log (never by copying
    folders), so a copy holds exactly the committed snapshot. The rewrite is
    narrow: every task copies its own input split, with no shuffle.
    """
    assert_not_input(df, dst)
    writer = df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.save(dst)


def replicate_tables(spark: SparkSession, tables: dict[str, tuple[DataFrame, str | None]], dst_root: str,
                     fmt: str = "parquet") -> DataFrame:
    """Copy each ``name -> (snapshot, partition column)`` under ``dst_root/name``.

    The copies are independent jobs and are submitted together from a few
    threads. Returns one row per table: its name and the number of rows in
    the copy, counted from the copy itself.
    """
    targets = {name: f"{dst_root.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        jobs = [pool.submit(replicate_table, df, targets[name], part, fmt)
                for name, (df, part) in tables.items()]
        for job in jobs:
            job.result()
    counts = [spark.read.format(fmt).load(targets[name]).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name in tables]
    return reduce(DataFrame.unionByName, counts)
