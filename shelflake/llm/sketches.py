"""Document fingerprints as threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash in a fixed fraction of the hash range. Its size
follows the text's, so two very unequal texts still share the hashes of what
they share, and sketches can be merged: ``merged`` gives that of all shingles of both.

With a quarter of the hashes kept, an estimate from a text of n shingles has a standard
error of at most ``1 / sqrt(n)``: 0.1 from about 100 words on. A text of fewer than about
20 words may have no hash below the threshold. Its sketch then is its smallest hash
alone, which tells it from other texts but estimates nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.25
LOWEST = -2 ** 63
THRESHOLD = int(LOWEST + KEPT_FRACTION * 2 ** 64)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where ``body`` uses it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column) -> Column:
    """The sorted distinct shingle hashes below the threshold or, if there are none, the smallest hash.

    A text of fewer words is one shingle; one without words, or null, has an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = _let(words, lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1))),
        lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))).otherwise(F.array().cast("array<long>")))
    return _let(hashes, lambda h: _let(F.array_min(h), lambda least: F.array_sort(F.array_distinct(
        F.filter(h, lambda x: (x < THRESHOLD) | (x == least))))))


def merged(a: Column, b: Column) -> Column:
    """The sketch of the shingles of both texts."""
    return _let(F.array_sort(F.array_union(a, b)),
                lambda h: F.filter(h, lambda x: (x < THRESHOLD) | (x == F.get(h, F.lit(0)))))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has too, 0 to 1.

    Null if either text has no hash below the threshold: there is nothing to estimate from.
    """
    return F.when((F.get(a, F.lit(0)) < THRESHOLD) & (F.get(b, F.lit(0)) < THRESHOLD),
                  F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b)))


def likeness(a: Column, b: Column) -> Column:
    """``containment`` or, where that can't be estimated, 1 for equal smallest hashes and 0 for others.

    Texts without words are like each other and unlike all others.
    """
    return F.coalesce(containment(a, b), F.get(a, F.lit(0)).eqNullSafe(F.get(b, F.lit(0))).cast("double"))


def sketch_text(hashes: Column) -> Column:
    """A sketch as text, 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _number_below(cuts: list[int], key: Column) -> Column:
    """How many of the ascending ``cuts`` are below ``key``: first by whole blocks, then within the last of them."""
    if not cuts:
        return F.lit(0)
    size = isqrt(len(cuts)) + 1
    blocks = [cuts[i:i + size] for i in range(0, len(cuts), size)]

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda cut: cut < key))
    full = below(F.lit([block[0] for block in blocks]).cast("array<long>"))
    return F.when(full > 0, (full - 1) * size + below(F.element_at(
        F.lit(blocks).cast("array<array<long>>"), F.greatest(full, F.lit(1))))).otherwise(0)


def with_next_row(rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Add ``next``: the named columns of the row with the next smaller id; after the smallest, the largest's.

    Equal ids follow each other by their columns; null ids come last. The order is split at
    quantiles of the id, so no task sorts more than its share. The first row of
    each range is also dealt to the range before it, where its last row finds it.
    """
    spark = rows.sparkSession
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(LOWEST))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(rows.select(key.alias("k")).agg(F.percentile_approx("k", steps, 10 * ranges)).first()[0] or []))
    place = _number_below(cuts, key)
    dealt = rows.withColumns({"_key": key, "_range": place, "_guest": F.lit(False)})
    tops = {r["_range"]: r["top"] for r in dealt.groupBy("_range").agg(F.max("_key").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    before = {tops[r]: order[i - 1] for i, r in enumerate(order)}  # the range whose last row a top row follows
    heads = (dealt.where(F.col("_key").isin(list(before)))
             .withColumns({"_range": F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)),
                                                  F.col("_key")), "_guest": F.lit(True)})) if before else dealt
    within = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"), *columns)
    return (dealt.unionByName(heads).withColumn("next", F.lead(F.struct(*columns)).over(within))
            .where("not _guest").drop("_key", "_range", "_guest"))
