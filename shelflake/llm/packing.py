"""Pack token sequences into as few fixed-size training sequences as best fit finds.

Best fit is planned over the histogram of lengths, which has at most as many
entries as a sequence has tokens, not over documents. Each planned slot covers a
range of ranks within one length, and documents take their slots by rank.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.memo import Memo
from shelflake.llm.staging import new_run_dir, stage

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Byte-level BPE ids of texts, as a ``tokenizers`` file of that kind gives them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in set(plain)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.words = Memo(self._word)

    def _encode(self, text: str) -> bytes:
        if self.special.search(text):
            return np.array(self.encoding.encode(text, allowed_special="all"), "<u4").tobytes()
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def _word(self, word: str) -> bytes | None:
        """The ids of a word with the space before it, or None where that space is part of a longer run of white space."""
        bare = word.removeprefix(" ")
        return self._encode(word) if bare == bare.strip() and (bare or not word) else None

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        first, *rest = text.split(" ")
        ids = [self.words[first], *map(self.words.__getitem__, [" " + word for word in rest])]
        return self._encode(text) if None in ids else b"".join(ids)


@lru_cache(maxsize=2)
def byte_encoder(path: str) -> ByteEncoder:
    """The encoder for the file at ``path``, built once per process."""
    return ByteEncoder(path)


def pieces_of(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, text_column: str = "text") -> DataFrame:
    """One row per piece of each text's ids plus ``end_id``: ``piece``, ``start``, ``length`` and ``ids``.

    Only texts of more than ``size`` ids are cut, into pieces of ``size`` after a
    first one with what is left over. A null text counts as empty. ``ids`` is
    binary: little-endian unsigned 32-bit integers.
    """
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<struct<start:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoder, ends, starts, pieces = byte_encoder(tokenizer_path), [0], [], []
        for text in texts.to_pylist():
            ids = encoder.encode(text or "") + end
            cuts = [0, *range(len(ids) % (4 * size) or 4 * size, len(ids), 4 * size), len(ids)]
            starts += [c // 4 for c in cuts[:-1]]
            pieces += [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            ends.append(len(pieces))
        rows = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())], ["start", "ids"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
    others = [c for c in docs.columns if c != text_column]
    return (docs.select(*others, F.posexplode(cut(text_column)).alias("piece", "_cut"))
            .select(*others, "piece", "_cut.start", (F.octet_length("_cut.ids") / 4).cast("long").alias("length"), "_cut.ids"))


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing slots for ``counts[length]`` items of each length.

    Each slot row ``(length, first_rank, ranks, sequence, per_sequence, offset)``
    places items ``first_rank`` and on, ``per_sequence`` to a sequence, from ``sequence`` on.
    """
    slots, used = [], 0
    free: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of sequences (first, number)
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((r for r in free if r >= length), default=0)
            if room:
                first, number = free[room].pop()
                if not free[room]:
                    del free[room]
            else:
                room, first, number = size, used, -(-left // (size // length))
                used += number
            each = min(room // length, left)
            taken = min(number, left // each)
            slots.append((length, rank, taken * each, first, each, size - room))
            rank, left = rank + taken * each, left - taken * each
            if taken < number:
                free.setdefault(room, []).append((first + taken, number - taken))
            if room > each * length:
                free.setdefault(room - each * length, []).append((first, taken))
    return slots


def best_fit(pieces: DataFrame, size: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``; no rows stay no rows.

    Ranks within a length are counted in many shares, so a length that most
    rows have is spread over many tasks. The plan has a few rows per
    distinct length at most, however many pieces there are.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = stage(pieces.withColumn("_row", F.monotonically_increasing_id()), new_run_dir(spark, "packing"), "pieces")
    pieces = stored.withColumn("_share", F.col("_row") % shares)
    counts = pieces.groupBy("length", "_share").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(plan(totals, size), "length long, first_rank long, ranks long, sequence long, "
                                                      "per_sequence long, room_at long")
    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    shares_from = counts.select("length", "_share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_from"))
    order = Window.partitionBy("length", "_share").orderBy("_row")
    ranked = (pieces.withColumn("_rank", F.row_number().over(order) - 1)
              .join(shares_from, ["length", "_share"]).withColumn("_rank", F.col("_rank") + F.col("_from")))
    at = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(slots.withColumnRenamed("length", "_length")),
                        (F.col("length") == F.col("_length")) & (at >= 0) & (at < F.col("ranks")))
            .withColumns({"sequence_id": F.col("sequence") + F.floor(at / F.col("per_sequence")),
                          "offset": F.col("room_at") + at % F.col("per_sequence") * F.col("length")})
            .select(*[c for c in pieces.columns if c not in ("_row", "_share")], "sequence_id", "offset"))
