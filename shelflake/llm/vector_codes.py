"""Compress vectors to a byte per part, by codebooks learnt with Lloyd's method.

A vector is cut into equal parts, and each part is replaced by the number of the
most similar entry in the codebook of its position. To learn the codebooks, parts
are dealt once to the owner of their position and entry. In each round the owners average
the members they hold; then only parts that are now closer to another entry
move to their new owner, and all others stay where they are stored. A popular entry has many
owners, told apart by a salt, so equal vectors never meet in one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.llm.staging import new_run_dir, stage

MEMBER = "position int, entry int, salt int, part array<long>"
ROWS_AT_ONCE = 4096


def _nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row its nearest entry, the first of equally near ones, and the squared distance."""
    entry, error = np.empty(len(rows), np.int32), np.empty(len(rows), np.int64)
    for at in range(0, len(rows), ROWS_AT_ONCE):
        some = slice(at, at + ROWS_AT_ONCE)
        apart = (rows[some] ** 2).sum(1)[:, None] - 2 * rows[some] @ book.T + (book ** 2).sum(1)
        entry[some], error[some] = apart.argmin(1), apart.min(1)
    return entry, error


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def _entry_of(books: np.ndarray):
    """The nearest entry of a part in the codebook of its position."""
    @F.arrow_udf("int")
    def entry(positions: pa.Array, parts: pa.Array) -> pa.Array:
        place, rows = positions.to_numpy(), _matrix(parts, books.shape[2])
        found = np.empty(len(rows), np.int32)
        for position in np.unique(place):
            own = place == position
            found[own] = _nearest(rows[own], books[position])[0]
        return pa.array(found)
    return entry("position", "part")


def _averaged(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry as the mean of its members, rounded down; entries without members stay."""
    width = books.shape[2]
    sums = members.groupBy("position", "entry").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("part")[i]) for i in range(width))).alias("total"))
    books = books.copy()
    for row in sums.collect():  # a row per codebook entry at most
        books[row["position"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return books


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks of ``entries`` integer entries for each of ``parts`` positions: ``[position, entry, component]``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers whose squared distances stay below 2**62.
    Codebooks start as the parts of the vectors with the smallest ids, null ids last; with
    fewer vectors they are shorter, and without any they are empty. All vectors must
    have the same length, a multiple of ``parts``.
    """
    seeds = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    if not seeds:
        return np.empty((parts, 0, 0), np.int64)
    if len(seeds[0]["vector"]) % parts:
        raise ValueError(f"vectors of {len(seeds[0]['vector'])} components can't be cut into {parts} equal parts")
    width = len(seeds[0]["vector"]) // parts
    books = np.array([r["vector"] for r in seeds], np.int64).reshape(len(seeds), parts, width).swapaxes(0, 1)
    run_dir, owners = new_run_dir(vectors.sparkSession, "codebooks"), ["position", "entry", "salt"]
    shares = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda i: F.slice("vector", i * width + 1, F.lit(width)))
    members = (vectors.select(F.posexplode(cut).alias("position", "part"),
                              F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int").alias("salt"))
               .withColumn("entry", _entry_of(books)).select(*owners, "part"))
    members = stage(members.repartition(*owners), run_dir, "members-0")
    books = _averaged(members, books)
    for at in range(1, rounds):
        path = f"{run_dir}/round-{at}"
        (members.withColumn("nearest", _entry_of(books))
         .select("position", F.col("nearest").alias("entry"), "salt", "part", (F.col("nearest") != F.col("entry")).alias("leaves"))
         .write.partitionBy("leaves").parquet(path))
        stored = members.sparkSession.read.schema(f"{MEMBER}, leaves boolean").parquet(path)
        arrived = stage(stored.where("leaves").select(*owners, "part").repartition(*owners), run_dir, f"members-{at}")
        members = stored.where("not leaves").select(*owners, "part").union(arrived)
        books = _averaged(members, books)
    return books


def with_codes(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``coded``: the ``code``, one byte per part, and its ``error``, the squared distance to what it stands for."""
    parts, _, width = books.shape

    @F.arrow_udf("struct<code:binary,error:long>")
    def encode(lists: pa.Array) -> pa.Array:
        rows = _matrix(lists, parts * width)
        found = [_nearest(rows[:, i * width:(i + 1) * width], books[i]) for i in range(parts)] if len(rows) else []
        codes = np.stack([entry for entry, _ in found], 1).astype(np.uint8) if found else rows
        errors = sum((error for _, error in found), np.zeros(len(rows), np.int64))
        return pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)], ["code", "error"])
    return vectors.withColumn("coded", encode("vector"))


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
