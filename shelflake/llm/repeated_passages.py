"""Find and remove passages that an earlier document already has, exact to the byte.

A suffix array would sort every position of the corpus by the text that follows.
What counts here is only which positions share their next ``length`` bytes, so
positions are put into buckets and the buckets refined, as in bucket-pointer refinement.

A bucket is one q-gram. It is refined by the identifiers of the buckets at later
offsets, and the refined identifiers are used again to refine further: those of
24 bytes give those of 48, these give those of 50. An identifier follows from the
text alone, so tasks agree on it without exchanging the buckets of all positions.
What is exchanged and sorted:

1. Q-grams. Of each ``length``-byte string only the q-gram with the smallest
   identifier is sent, its anchor. Equal strings have equal anchors, and neighbouring
   strings mostly share one, so about one position in fourteen travels.
2. Within an anchor's bucket, the refined identifier of the text on both sides, as far
   as any string through it reaches. Where that agrees with an earlier document, all
   those strings repeat.
3. Where an anchor's bucket still holds different surroundings, the refined
   identifiers of the strings themselves.

Each step only looks at buckets that the one before left undecided.

A q-gram that a large part of all texts has would make one huge bucket. Such
buckets are dealt into shares by document. What repeats within a share repeats;
the first of each share goes on to the next step, which compares them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.staging import new_run_dir, spare_name, stage

GRAM = 24
BYTES_AT_ONCE = 1 << 17  # keeps the arrays of one step in the processor's cache
COMMON_SAMPLE = 0.02  # of the texts, to find common q-grams; decides how rows are spread, not what is found
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)
TABLE = np.random.default_rng(20).integers(0, 2 ** 64, 256, np.uint64)  # a random number per byte


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)), dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(29))


def _refined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of buckets split by the identifiers of those at a later offset."""
    return _mix(bucket * MIX + later)


class Strings:
    """All ``length``-byte strings of some texts, with their anchors and bucket identifiers."""

    def __init__(self, texts: list[bytes], length: int):
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.length, size = length, len(data)
        ends = np.cumsum([len(t) for t in texts])
        self.bounds = np.append(0, ends)
        # Starts of strings that lie within one text, and the text each belongs to.
        counts = np.maximum(0, np.diff(self.bounds) - length + 1)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.first = np.append(0, np.cumsum(counts))
        self.start = np.arange(len(self.text)) - np.repeat(self.first[:-1] - self.bounds[:-1], counts)
        if not len(self.start):
            self.anchor_of = self.anchor = self.start
            self.gram = self.around = np.empty(0, np.int64)
            return
        sums = np.append(np.uint64(0), np.cumsum(TABLE[data] * _powers(BASE, size), dtype=np.uint64))
        self.grams = order = _mix((sums[GRAM:] - sums[:-GRAM]) * _powers(pow(BASE, -1, 2 ** 64), size - GRAM + 1))
        least, reach, grams = np.arange(len(order)), 1, length - GRAM + 1
        while reach < grams:  # the leftmost smallest q-gram of ever longer stretches
            step = min(reach, grams - reach)
            left, right = least[:-step], least[step:]
            least = np.where(order[right] < order[left], right, left)
            reach += step
        at = least[self.start]
        new = np.append(True, (at[1:] != at[:-1]) | (self.text[1:] != self.text[:-1]))
        self.anchor, self.anchor_of = at[new], np.cumsum(new) - 1
        self.anchor_text = self.text[new]
        self.gram = order[self.anchor].view(np.int64)
        begin = np.maximum(self.bounds[self.anchor_text], self.anchor - (length - GRAM))
        end = np.minimum(self.bounds[self.anchor_text + 1], self.anchor + length)
        shape = ((self.anchor - begin) * 2 * length + end - begin).astype(np.uint64)
        around = _refined(self._buckets(begin, length), self._buckets(end - length, length))
        self.around = _refined(around, shape).view(np.int64)

    def _buckets(self, start: np.ndarray, length: int) -> np.ndarray:
        """Identifiers of the buckets that hold the ``length``-byte strings at ``start``."""
        if length == GRAM:
            return self.grams[start]
        known = GRAM
        while 2 * known < length:
            known *= 2
        return _refined(self._buckets(start, known), self._buckets(start + (length - known), known))

    def whole(self, strings: np.ndarray) -> np.ndarray:
        """Bucket identifiers of the given strings."""
        return self._buckets(self.start[strings], self.length).view(np.int64)


def _in_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of about ``BYTES_AT_ONCE`` of text."""
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // BYTES_AT_ONCE
    cuts = np.append(np.flatnonzero(np.append(True, np.diff(sizes) > 0)), len(sizes)) if len(sizes) else []
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_groups(batch):
                found = Strings(part.column("text").to_pylist(), length)
                if len(found.anchor):
                    ids = part.column("id").to_numpy()[found.anchor_text]
                    yield pa.RecordBatch.from_pydict({"id": ids, "gram": found.gram, "around": found.around})
    return run


def _marked(values: np.ndarray, marks) -> np.ndarray:
    return np.isin(values, marks.values.to_numpy()) if marks.is_valid else np.zeros(len(values), bool)


def _undecided(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _in_groups(batch):
                found = Strings(part.column("text").to_pylist(), length)
                for i, (key, marks) in enumerate(zip(part.column("id"), part.column("open"))):
                    own = np.arange(found.first[i], found.first[i + 1])
                    own = own[_marked(found.around[found.anchor_of[own]], marks)]
                    strings, at = np.unique(found.whole(own), return_index=True)
                    yield pa.RecordBatch.from_pydict({"id": np.full(len(at), key.as_py(), np.int64),
                                                      "gram": found.gram[found.anchor_of[own[at]]], "string": strings})
    return run


def _spans(length: int):
    @F.arrow_udf("array<struct<start:int,end:int>>")
    def spans(texts: pa.Array, repeated: pa.Array, strings: pa.Array) -> pa.Array:
        rows = []
        for text, around, whole in zip(texts, repeated, strings):
            if not (around.is_valid or whole.is_valid):
                rows.append([])
                continue
            found = Strings([text.as_py()], length)
            again = _marked(found.around[found.anchor_of], around)
            if whole.is_valid:
                again |= _marked(found.whole(np.arange(len(found.start))), whole)
            start = found.start[again]
            # Strings that touch or overlap make one span.
            apart = np.flatnonzero(np.diff(start) > length)
            rows.append([{"start": a, "end": b + length} for a, b in zip(
                start[np.append(0, apart + 1)].tolist(), start[np.append(apart, -1)].tolist())] if len(start) else [])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
    return spans


def _common_grams(texts: DataFrame, length: int, run_dir: str) -> tuple[list[int], int]:
    """Q-grams with more than an average task's share of a sample's anchors, fewer than there are tasks; and that number."""
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = texts.sample(COMMON_SAMPLE, seed=1).mapInArrow(_anchors(length), "id long, gram long, around long")
    counts = stage(anchors.groupBy("gram").agg(F.count("*").alias("n")), run_dir, "gram-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [r["gram"] for r in counts.where(F.col("n") * tasks > total).collect()], tasks


def with_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50) -> DataFrame:
    """Add ``repeated``: the byte spans ``(start, end)`` covered by strings that start in a document with a smaller id.

    A column of that name is replaced.
    A string is ``length`` bytes of UTF-8 within one text; overlaps count, and
    strings are judged on the texts as given; ``length`` is at least ``GRAM``. Null and short texts have no
    spans. Rows without an id have none either and don't count as earlier; rows that share an
    id don't count as earlier than each other.
    """
    run_dir = new_run_dir(docs.sparkSession, "passages")
    texts = docs.where(F.col(id_column).isNotNull() & (F.octet_length(text_column) >= length)).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    common, tasks = _common_grams(texts, length, run_dir)
    share = F.when(F.col("gram").isin(common), F.pmod(F.xxhash64("id"), F.lit(tasks)))

    anchors = texts.mapInArrow(_anchors(length), "id long, gram long, around long").withColumn("share", share)
    same, gram = Window.partitionBy("gram", "share", "around"), Window.partitionBy("gram", "share")
    marks = (anchors.withColumns({"earlier": F.min("id").over(same) < F.col("id"),
                                  "mixed": F.col("share").isNotNull()
                                           | ((F.min("around").over(gram) < F.max("around").over(gram))
                                              & (F.min("id").over(gram) < F.max("id").over(gram)))})
             .where("earlier or mixed").groupBy("id").agg(
                 F.collect_set(F.when(F.col("earlier"), F.col("around"))).alias("again"),
                 F.collect_set(F.when(~F.col("earlier"), F.col("around"))).alias("open")))
    marks = stage(marks, run_dir, "marks")

    strings = (texts.join(marks.where(F.size("open") > 0).select("id", "open"), "id")
               .mapInArrow(_undecided(length), "id long, gram long, string long").withColumn("share", share))
    within = Window.partitionBy("gram", "share", "string")
    # At most one document per share is left to compare; decided rows stay apart from each other.
    across = Window.partitionBy("gram", "string", "decided")
    strings = (strings.withColumn("decided", F.when(F.min("id").over(within) < F.col("id"), F.col("id")))
               .where("decided is not null or share is not null")
               .withColumn("earlier", F.col("decided").isNotNull() | (F.min("id").over(across) < F.col("id")))
               .where("earlier").groupBy("id").agg(F.collect_set("string").alias("strings")))
    key, again, whole = (spare_name(docs, c) for c in ("id", "again", "strings"))
    found = (marks.where(F.size("again") > 0).select("id", "again").join(stage(strings, run_dir, "strings"), "id", "full")
             .withColumnsRenamed({"id": key, "again": again, "strings": whole}))
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return (docs.join(found, docs[id_column] == F.col(key), "left")
            .withColumn("repeated", _spans(length)(data, again, whole)).select(*(c for c in docs.columns if c != "repeated"), "repeated"))


def kept_bytes(text_column: str = "text") -> F.Column:
    """The UTF-8 bytes of the text outside its ``repeated`` spans, joined."""
    data = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("repeated.end"))
    ends = F.concat(F.col("repeated.start"), F.array(F.octet_length(data)))
    parts = F.transform(F.arrays_zip(starts.alias("a"), ends.alias("b")),
                        lambda part: F.substring(data, part["a"] + 1, part["b"] - part["a"]))
    return F.when(F.size("repeated") == 0, data).otherwise(
        F.aggregate(parts, F.lit("").cast("binary"), lambda done, part: F.concat(done, part)))
