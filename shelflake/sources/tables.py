"""Batch and streaming access to lakehouse tables.

Tables are Parquet by default; pass ``fmt="delta"`` on clusters that ship the
Delta connector. Every read applies the declared schema.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelflake.schemas import TABLES
from shelflake.session import table_path


def _is_missing_path(err: AnalysisException) -> bool:
    condition = getattr(err, "getCondition", None)
    name = condition() if condition else err.getErrorClass()
    return name == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", missing_ok: bool = False) -> DataFrame:
    """Read a whole table snapshot with its declared schema.

    With ``missing_ok`` a path that does not exist yields an empty DataFrame of
    that schema; any other read error still fails.
    """
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "delta":
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        if missing_ok:
            # Resolve the file listing now so that a missing path surfaces here.
            df.schema
        return df
    except AnalysisException as err:
        if missing_ok and _is_missing_path(err):
            if schema is None:
                raise
            return spark.createDataFrame([], schema)
        raise


def read_named(spark: SparkSession, tables_dir: str, name: str, missing_ok: bool = False) -> DataFrame:
    """Read table ``name`` (one of the project's tables) from ``tables_dir``."""
    return read_table(spark, table_path(tables_dir, name), TABLES[name], missing_ok=missing_ok)


def on_date(df: DataFrame, day: date | str, column: str = "business_date") -> DataFrame:
    """Keep one date. On a table partitioned by ``column`` this prunes to one partition."""
    return df.where(F.col(column) == F.lit(day).cast("date"))


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                      file_filter: str | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Read a table incrementally, every partition, as new files are committed.

    ``path`` is the table folder. ``file_filter`` (a glob on file names) limits
    the stream to matching files, e.g. one extract file inside a shared folder.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    if fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` with its scheme and host, and the file system it is on."""
    raw = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = raw.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(raw), system


def input_roots(df: DataFrame) -> list[str]:
    """The folders and files that the scans of ``df`` were pointed at, fully qualified."""
    leaves, roots = df._jdf.queryExecution().optimizedPlan().collectLeaves(), []
    for i in range(leaves.size()):
        relation = leaves.apply(i)
        if relation.getClass().getSimpleName() == "LogicalRelation" and hasattr(relation.relation(), "location"):
            paths = relation.relation().location().rootPaths()
            roots += [paths.apply(j).toString() for j in range(paths.size())]
    return roots


def assert_not_input(df: DataFrame, target: str) -> None:
    """Refuse to write ``df`` over a location it reads from.

    Overwriting a path that the same plan scans deletes the data before it is
    read, so catalog snapshots always go to a new location. Root paths are
    compared, whatever the number of files under them; a target inside or above an
    input is refused too.
    """
    goal = _hadoop_path(df.sparkSession, target)[0].toString().rstrip("/") + "/"
    for source in input_roots(df):
        root = _hadoop_path(df.sparkSession, source)[0].toString().rstrip("/") + "/"
        if root.startswith(goal) or goal.startswith(root):
            raise ValueError(f"refusing to overwrite {target}: the job reads from it")


def refuse_streamed_table(spark: SparkSession, target: str) -> None:
    """Refuse a batch write into a Parquet table that a stream maintains."""
    log, system = _hadoop_path(spark, f"{target.rstrip('/')}/_spark_metadata")
    if system.exists(log):
        raise ValueError(f"refusing to write to {target}: a stream maintains it")


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a whole new table snapshot to ``path`` (never one of its inputs)."""
    assert_not_input(df, path)
    df.write.format(fmt).mode("overwrite").save(path)


def rebalance_by(df: DataFrame, *columns: str) -> DataFrame:
    """Shuffle rows so that each partition value lands in right-sized files.

    The rebalance hint lets adaptive execution split a hot value over several
    tasks and merge small ones, so one busy date does not become one huge file.
    """
    return df.hint("rebalance", *columns)


def write_partitions(df: DataFrame, path: str, column: str | list[str] = "business_date",
                     fmt: str = "parquet", rebalance: bool = False) -> None:
    """Replace only the ``column`` partitions present in ``df``; keep the others.

    A null partition value is a partition of its own. Rerunning with the same
    rows leaves the same table. By default the write is narrow: each task
    writes the partitions its own rows fall in, which suits inputs that are
    already laid out by date (event extracts, date-partitioned tables). Pass
    ``rebalance=True`` for rows generated in another layout, such as one row
    per book per date, to get right-sized files at the cost of one shuffle.
    """
    columns = [column] if isinstance(column, str) else list(column)
    assert_not_input(df, path)
    data = rebalance_by(df, *columns) if rebalance else df
    (data.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).save(path))


def first_rows(df: DataFrame, n: int = 10, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows of a table for a quick look; pass ``order_by`` for a repeatable answer."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def trailing_dates(df: DataFrame, day: date | str, days: int, column: str = "business_date") -> DataFrame:
    """Keep ``day - days <= column <= day``; literal bounds, so partitions outside are pruned."""
    end = day if isinstance(day, date) else date.fromisoformat(str(day))
    start = end - timedelta(days=days)
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))
