"""Intermediate tables in the shared folder, so that a lost executor costs a re-read, not a re-run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake.session import new_run_dir, table_path


# Drop a query's shuffle files when it ends, not when the driver next collects its garbage.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Write ``df`` once under ``run_dir`` and return the stored table, which has no lineage."""
    path, conf = f"{run_dir}/{name}", df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a whole table."""
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it, for a column that is dropped again."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


__all__ = ["new_run_dir", "read_columns", "spare_name", "stage"]
