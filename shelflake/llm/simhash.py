"""SimHash near-duplicate detection with a pigeonring candidate filter.

The 64 fingerprint bits form a ring of segments. If two fingerprints differ in
at most ``t`` bits, then from some segment on, every run of ``l`` consecutive
segments differs in at most ``l * t / m`` bits. With three segments and two
bits that means: one segment equal, the next at most one bit apart, all three
at most two. The first two conditions are the join key, so only pairs that
already share two thirds of their bits reach the full Hamming check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflake.llm.components import connected_components
from shelflake.llm.staging import new_run_dir, stage

SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))  # first bit and width, a ring
MAX_BITS = 2
HASHES_AT_ONCE = 65_536


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, unsigned; 0 for a text without words.

    Words are lower-cased (A-Z) runs of anything but ASCII white space. A bit is
    set if it is set in over half the XXH64 values of the word shingles, repeats
    included; a text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(shingles), HASHES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles[at:at + HASHES_AT_ONCE]], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(shingles), bitorder="little").view("<u8")[0])


def with_simhash(docs: DataFrame, text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed long) to every row."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64))
    return docs.withColumn("fingerprint", fingerprint(text_column))


def _segment(start: int, width: int):
    return F.shiftrightunsigned("fp", start).bitwiseAND(F.lit((1 << width) - 1))


def near_pairs(fingerprints: DataFrame) -> DataFrame:
    """All pairs ``u < v`` of distinct fingerprints (column ``fp``) at most ``MAX_BITS`` bits apart.

    A pair may come up once per segment that starts a valid chain.
    """
    chains = []
    for i, (start, width) in enumerate(SEGMENTS):
        next_start, next_width = SEGMENTS[(i + 1) % len(SEGMENTS)]
        flips = F.lit([0, *(1 << bit for bit in range(next_width))]).cast("array<long>")
        chains.append(F.struct(F.lit(i).alias("chain"), _segment(start, width).alias("equal"),
                               _segment(next_start, next_width).alias("close"), flips.alias("flips")))
    keys = fingerprints.select("fp", F.explode(F.array(*chains)).alias("key")).select("fp", "key.*")
    stored = keys.select(F.col("fp").alias("u"), "chain", "equal", "close")
    probes = (keys.withColumn("flip", F.explode("flips"))
              .select(F.col("fp").alias("v"), "chain", "equal", F.col("close").bitwiseXOR(F.col("flip")).alias("close")))
    near = F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= MAX_BITS
    # Spark's size estimates leave out the rows that explode adds, so it would broadcast far too many.
    return stored.hint("merge").join(probes, ["chain", "equal", "close"]).where((F.col("u") < F.col("v")) & near).select("u", "v")


def _first_of_groups(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """Every row's ``id`` and ``fingerprint``, and for each fingerprint the ``first`` row of its group.

    The first has the smallest id, null ids last, and of those the smallest ``text_hash``.
    Equal fingerprints are one node of the graph, so copies cost one row each, not one per pair.
    The second table has about as many rows as there are documents, so joins never broadcast it.
    """
    run_dir = new_run_dir(docs.sparkSession, "simhash")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    prints = stage(with_simhash(texts, "text", shingle_words).select("id", "fingerprint", text_hash("text")), run_dir, "fingerprints")
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    nodes = stage(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(row).alias("own")), run_dir, "nodes")
    roots = connected_components(near_pairs(nodes), run_dir)
    rooted = nodes.join(roots, nodes.fp == roots.u, "left").select("fp", "own", F.coalesce("v", "fp").alias("root"))
    smallest = (rooted.join(roots.select(F.col("v").alias("root")).distinct(), "root")
                .groupBy("root").agg(F.min("own").alias("least")))
    return prints, rooted.join(smallest, "root", "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("least", "own").alias("first")).hint("merge")


def text_hash(text_column: str) -> Column:
    """A hash of the text, the same for a null and an empty one."""
    return F.xxhash64(F.coalesce(text_column, F.lit(""))).alias("text_hash")


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``MAX_BITS`` differing bits. Texts without words, null ones included, share
    fingerprint 0 and are linked like any other; repeated rows come back
    repeated; a null id never names a group unless all its ids are null.
    """
    prints, firsts = _first_of_groups(docs, id_column, text_column, shingle_words)
    return prints.join(firsts, "fingerprint").select(
        F.col("id").alias(id_column), "fingerprint", F.col("first.id").alias("component_id"))


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest id; of equal rows one stays.

    Columns may have any names.
    """
    _, firsts = _first_of_groups(docs, id_column, text_column, shingle_words)
    kept = firsts.select("first.id", "first.text_hash").distinct()
    # The row with the text travels once: the join and the choice among equal rows share one partitioning.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_column).alias("doc"), text_hash(text_column))
    return (rows.join(kept, rows.doc.eqNullSafe(kept.id) & (rows.text_hash == kept.text_hash), "left_semi")
            .dropDuplicates(["doc", "text_hash"]).select("row.*"))
