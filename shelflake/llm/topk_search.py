"""Exact top-k inner-product search by distributed histogram selection.

Every query is scored against every vector. Rather than sorting scores, each
round counts them in a histogram per query, adds the histograms up over the
cluster, and narrows the range that holds the query's k-th best score, until
that score is known exactly. One last pass keeps the scores at or above it and
settles ties by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.llm.staging import new_run_dir

QUERIES_PER_PASS = 1 << 16  # kept in memory by every task
QUERIES_PER_BLOCK = 1024
BINS = 4096
ROWS_PER_PRODUCT = 1024


def is_finite(vector: Column) -> Column:
    """True for a vector that is not null and holds no null, NaN or infinite component."""
    return vector.isNotNull() & ~F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))


def floored(vector: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``."""
    return F.transform(vector, lambda v: F.floor(F.lit(scale) * v.cast("double")))


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``(vec_id, vector)`` with each component as ``floor(scale * x)``.

    Rows without an id, and vectors that are null or hold a null, NaN or infinite
    component, are left out.
    """
    x = F.col(vector_column)
    return vectors.where(F.col(id_column).isNotNull() & is_finite(x)).select(
        F.col(id_column).cast("long").alias("vec_id"), floored(x, scale).alias("vector"))


def _matrices(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and an integer matrix of the batch's vectors of ``width`` components, a few rows at a time."""
    lists = batch.column("vector")
    batch = batch.filter(pc.equal(pc.list_value_length(lists), width))
    ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), width)
    for at in range(0, len(ids), ROWS_PER_PRODUCT):
        yield ids[at:at + ROWS_PER_PRODUCT], flat[at:at + ROWS_PER_PRODUCT]


def _products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Exact integer inner products, one column per query."""
    bound = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    if bound < 2 ** 53:  # doubles hold every partial sum exactly, and multiply much faster
        return (rows.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return rows @ queries.T


def _norms(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = 0.0
        for batch in batches:
            for _, rows in _matrices(batch, width):
                most = max(most, float((rows.astype(np.float64) ** 2).sum(1).max(initial=0)))
        yield pa.RecordBatch.from_pydict({"norm": [most ** 0.5]})
    return run


def _scores(batches: Iterator[pa.RecordBatch], queries: np.ndarray) -> Iterator[tuple[slice, Iterator]]:
    """For each batch and block of queries: the block, and ids with their scores a few rows at a time."""
    for batch in batches:
        rows = list(_matrices(batch, queries.shape[1]))
        for at in range(0, len(queries), QUERIES_PER_BLOCK):
            block = slice(at, at + QUERIES_PER_BLOCK)
            yield block, ((ids, _products(matrix, queries[block])) for ids, matrix in rows)


def _histograms(asked, low: np.ndarray, span: int, step: int, wanted: np.ndarray):
    """Count the scores in ``[low, low + span)`` in bins of ``step``, per query.

    Bins below those that hold a query's ``wanted`` best scores of a batch can't hold
    the last wanted of all rows, so they are not sent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = asked.value
        for block, scored in _scores(batches, queries):
            n = len(query_ids[block])
            counts = np.zeros(n * BINS, np.int64)
            first = np.arange(n) * BINS
            for ids, scores in scored:
                above = scores - low[block]
                inside = (above >= 0) & (above < span) & (ids[:, None] != query_ids[block])
                counts += np.bincount((above // step + first)[inside], minlength=len(counts))
            counts = counts.reshape(n, BINS)
            better = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
            query, place = np.nonzero((counts > 0) & (better < wanted[block, None]))
            yield pa.RecordBatch.from_pydict(
                {"query": pa.array(query + block.start, pa.int32()), "wanted": wanted[query + block.start],
                 "bin": pa.array(place, pa.int32()), "rows": counts[query, place]})
    return run


def _winners(asked, kth: np.ndarray, ties: np.ndarray):
    """Rows above the k-th score and, of those equal to it, the ``ties`` smallest ids per query and batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = asked.value
        for block, scored in _scores(batches, queries):
            for ids, scores in scored:
                row, query = np.nonzero((scores >= kth[block]) & (ids[:, None] != query_ids[block]))
                score, query, found = scores[row, query], query + block.start, ids[row]
                order = np.lexsort((found, score == kth[query], query))  # a query's ties come last, by id
                score, query, found = score[order], query[order], found[order]
                tie = score == kth[query]
                start = np.searchsorted(query[tie], query[tie])
                keep = ~tie
                keep[tie] = np.arange(len(start)) - start < ties[query[tie]]
                yield pa.RecordBatch.from_pydict({"query": pa.array(query[keep], pa.int32()), "query_id": query_ids[query[keep]],
                                                  "vec_id": found[keep], "score": score[keep]})
    return run


def _kth_scores(vectors: DataFrame, asked, k: int, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k-th best score and how many rows at that score belong to its top k."""
    n = len(asked.value[0])
    low, span, wanted = np.full(n, -bound, np.int64), 2 * bound + 1, np.full(n, k, np.int64)
    best_first = Window.partitionBy("query").orderBy(F.desc("bin"))
    while True:
        step = -(-span // BINS)
        counts = (vectors.mapInArrow(_histograms(asked, low, span, step, wanted), "query int, wanted long, bin int, rows long")
                  .groupBy("query", "wanted", "bin").agg(F.sum("rows").alias("rows"))
                  .withColumn("above", F.sum("rows").over(best_first) - F.col("rows")))
        # The bin that holds the k-th score or, where a query has fewer scores, its last bin.
        rows = (counts.where("above < wanted").groupBy("query")
                .agg(F.min_by(F.struct("bin", "above"), "bin").alias("last")).select("query", "last.*").collect())
        for query, place, above in rows:
            low[query] += place * step
            wanted[query] -= above
        if step == 1 or not rows:
            return low, wanted
        span = step


def top_k(spark: SparkSession, queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scoring vectors of each query: ``query_id, rank, vec_id, score``.

    Both inputs are ``(vec_id long, vector array<long>)``; a query never finds
    its own id. Vectors are compared only with queries of the same length, and
    products must stay below 2**62.
    Equal scores rank by the smaller ``vec_id``; a query with fewer than ``k``
    others gets all of them; no queries or vectors give no rows.

    Up to ``QUERIES_PER_PASS`` queries are broadcast at a time, the only data that passes
    through the driver. The vectors are read a few times per pass, which is little beside
    its products, and never shuffled: what moves is a few bins per task, round and
    query, then at most the rows of its top k.
    """
    run_dir = new_run_dir(spark, "top-k")
    schema = "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{run_dir}/found")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    norms: dict[int, float] = {}
    for ids, matrix in _passes(queries):
        width = matrix.shape[1]
        if width not in norms:
            norms[width] = vectors.mapInArrow(_norms(width), "norm double").agg(F.max("norm")).first()[0] or 0.0
        asked = spark.sparkContext.broadcast((ids, matrix))
        longest = float((matrix.astype(np.float64) ** 2).sum(1).max()) ** 0.5
        kth, ties = _kth_scores(vectors, asked, k, int(norms[width] * longest) + 1)
        (vectors.mapInArrow(_winners(asked, kth, ties), "query int, query_id long, vec_id long, score long")
         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
         .select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(f"{run_dir}/found"))
        asked.unpersist()
    return spark.read.schema(schema).parquet(f"{run_dir}/found")


def _passes(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of the queries, equally long ones together, streamed partition by partition."""
    waiting: dict[int, list] = {}
    for row in queries.toLocalIterator():
        rows = waiting.setdefault(len(row["vector"]), [])
        rows.append((row["vec_id"], np.array(row["vector"], np.int64)))
        if len(rows) == QUERIES_PER_PASS:
            yield _pass(waiting.pop(len(row["vector"])))
    yield from map(_pass, waiting.values())


def _pass(rows: list) -> tuple[np.ndarray, np.ndarray]:
    ids, vectors = zip(*rows)
    return np.array(ids, np.int64), np.stack(vectors)
