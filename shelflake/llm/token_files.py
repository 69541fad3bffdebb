"""Token ids in flat binary files, with document boundaries in near-minimal space.

A file holds the ids of consecutive documents in one array, and two ascending lists
in Elias-Fano form: where each document ends, and the document ids. Such a list
takes about two bits a document more than the logarithm of its mean gap, and still
gives any single entry without reading the others. Nothing needs a table of
64-bit offsets, and a training job can map a file into memory and read any document.

A file, in little-endian order: ``HEADER``, the sizes in bytes of the two lists, the
lists, the ids with ``id_bytes`` each, and a closing line feed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.packing import byte_encoder

FILE_TOKENS = 1 << 23  # ids in a file, unless one document has more
FILE_DOCUMENTS = 1 << 16
MAX_RANGES = 10_000
RANGE_DOCUMENTS = 1 << 17
RANGE_END = 17  # bytes of the file that closes a range
EVERY = 64  # of so many entries one has its place noted
WORD = np.dtype("<u8")


class AscendingList:
    """Ascending 64-bit integers in Elias-Fano form: low bits as they are, high bits as gaps in unary."""

    def __init__(self, data: memoryview | bytes):
        self.count, self.first, self.low_bits, high = (int(x) for x in np.frombuffer(data, WORD, 4))
        places = -(-self.count // EVERY)
        at = 32 + 4 * places
        self.places = np.frombuffer(data, "<u4", places, 32)
        self.high = np.frombuffer(data, np.uint8, high, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at + high)

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        """The list's bytes; ``values`` are ascending 64-bit integers, repeats allowed."""
        values = np.asarray(values).astype(np.int64).view(np.uint64)
        first = values[0] if len(values) else np.uint64(0)
        values = values - first
        low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1) if len(values) else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
        high[ones] = 1
        high = np.packbits(high, bitorder="little").tobytes()
        return (np.array([len(values), first, low_bits, len(high)], WORD).tobytes() + ones[::EVERY].astype("<u4").tobytes()
                + high + np.packbits(low, bitorder="little").tobytes())

    def __len__(self) -> int:
        return self.count

    def _signed(self, value: int) -> int:
        value = (value + self.first) % 2 ** 64
        return value - 2 ** 64 if value >= 2 ** 63 else value

    def __getitem__(self, i: int) -> int:
        """Entry ``i``, found from the nearest noted place before it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self.places[i // EVERY]), i % EVERY
        while True:
            bits = np.unpackbits(self.high[at // 8:at // 8 + EVERY], bitorder="little")[at % 8:]
            ones = np.flatnonzero(bits)
            if left < len(ones):
                break
            at, left = at + len(bits), left - len(ones)
        start = i * self.low_bits
        low = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little") >> start % 8
        return self._signed((at + int(ones[left]) - i << self.low_bits) + low % (1 << self.low_bits))

    def all(self) -> np.ndarray:
        """Every entry, decoded at once."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little").reshape(self.count, self.low_bits)
        low = bits @ (np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)) if self.low_bits else np.uint64(0)
        return ((high.astype(np.uint64) << np.uint64(self.low_bits)) + low + np.uint64(self.first)).view(np.int64)


class Header(NamedTuple):
    """What a file begins with, each a 64-bit integer."""

    place: int  # which range of document ids it belongs to
    start: int  # ids of all documents in earlier files of that range
    documents: int  # those without a document id come first
    id_bytes: int


class TokenFile:
    """Reads a file from its bytes, such as ``mmap`` or ``numpy.memmap`` give them."""

    def __init__(self, data: memoryview | bytes):
        data = memoryview(data)
        *header, keys, ends = (int(x) for x in np.frombuffer(data, WORD, 6))
        self.header, at = Header(*header), 48
        self.keys, self.ends = AscendingList(data[at:at + keys]), AscendingList(data[at + keys:at + keys + ends])
        count = self.ends[self.header.documents - 1] if self.header.documents else 0
        self.ids = np.frombuffer(data, f"<u{self.header.id_bytes}", count, at + keys + ends)

    @staticmethod
    def pack(place: int, start: int, keys: list[int | None], documents: list[np.ndarray]) -> bytes:
        """The file's bytes, without the closing line feed; ``keys`` ascend, nulls first."""
        ids, ends = np.concatenate(documents), np.cumsum([len(d) for d in documents])
        lists = [AscendingList.pack(np.array([k for k in keys if k is not None], np.int64)), AscendingList.pack(ends)]
        header = np.array([*Header(place, start, len(keys), ids.itemsize), *map(len, lists)], WORD)
        return b"".join([header.tobytes(), *lists, ids.tobytes()])

    def __len__(self) -> int:
        return self.header.documents

    def __getitem__(self, i: int) -> np.ndarray:
        """The ids of the ``i``-th document."""
        end = self.ends[i]
        return self.ids[self.ends[i - 1] if i else 0:end]

    def document_ids(self) -> list[int | None]:
        """The document ids, in order."""
        return [None] * (len(self) - len(self.keys)) + self.keys.all().tolist()


def _files(tokenizer_path: str, end_id: int, file_tokens: int):
    """Encode the sorted texts of each range, and cut them into files and a closing record of the range's size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = byte_encoder(tokenizer_path), np.array([end_id], "<u4").tobytes()
        place, at, size, keys, ids = None, 0, 0, [], []

        def record(data: bytes) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"file": pa.array([data], pa.binary())})
        for batch in batches:
            for now, key, text in zip(*(batch.column(c) for c in ("place", "id", "text"))):
                tokens = np.frombuffer(encoder.encode(text.as_py()) + end, "<u4")
                tokens = tokens.astype("<u2") if tokens.max() < 1 << 16 else tokens
                changed = keys and now.as_py() != place
                if changed or size + len(tokens) > file_tokens and keys or len(keys) == FILE_DOCUMENTS:
                    yield record(TokenFile.pack(place, at, keys, ids))
                    at, size, keys, ids = at + size, 0, [], []
                if changed:
                    yield record(np.array([place, at], WORD).tobytes())
                    at = 0
                place = now.as_py()
                keys.append(key.as_py())
                ids.append(tokens)
                size += len(tokens)
        if keys:
            yield record(TokenFile.pack(place, at, keys, ids))
            yield record(np.array([place, at + size], WORD).tobytes())
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text", file_tokens: int = FILE_TOKENS) -> None:
    """Write every text's token ids and ``end_id`` under ``path``, ascending by document id over all files.

    A null text counts as empty. Rows without an id come first, and rows that share an id are
    ordered by their text. No rows give no files.
    The order is cut into ranges at quantiles of the id; texts move once, to the task of
    their range, which sorts and encodes them. A last, short file of each
    range has the range's number and its count of ids, which says where the next range starts.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    spark = docs.sparkSession
    ranges = min(MAX_RANGES, max(2 * spark.sparkContext.defaultParallelism, rows.count() // RANGE_DOCUMENTS))
    steps = [i / ranges for i in range(1, ranges)]
    cuts = np.unique(np.array(rows.agg(F.percentile_approx("id", steps, 10 * ranges)).first()[0] or [], np.int64))

    @F.arrow_udf("int")
    def place(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(cuts, ids.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, found), pa.int32())
    files = (rows.withColumn("place", place("id")).repartitionById(len(cuts) + 1, F.col("place"))
             .sortWithinPartitions("place", "id", "text").mapInArrow(_files(tokenizer_path, end_id, file_tokens), "file binary"))
    # The text writer stores a row's bytes as they are and a line feed after them, on any file system.
    (files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1)
     .option("compression", "none").text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files under ``path``: ``doc_id``, ``start`` (ids before it in all files) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path)
    is_file = F.col("length") > RANGE_END
    ends = sorted(tuple(np.frombuffer(r["content"], WORD, 2).tolist()) for r in files.where(~is_file).select("content").collect())
    starts = dict(zip([place for place, _ in ends], np.cumsum([0, *(size for _, size in ends)]).tolist()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                file = TokenFile(content.as_buffer())
                within = np.append(0, file.ends.all())
                ids = pa.Array.from_buffers(pa.binary(), len(file), [
                    None, pa.py_buffer((within * 4).astype(np.int32)), pa.py_buffer(file.ids.astype("<u4"))])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.document_ids(), pa.int64()),
                    "start": within[:-1] + file.header.start + starts[file.header.place], "ids": ids})
    return files.where(is_file).select("content").mapInArrow(read, "doc_id long, start long, ids binary")
