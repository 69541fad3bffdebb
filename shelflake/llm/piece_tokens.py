"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

All words of a batch lie in one flat array of symbols. Each round looks up the
rank of every neighbouring pair, finds the best rank per word, merges that
pair's leftmost occurrences in all words at once and closes the gaps, until no
word has a pair left to merge. The results equal those of the sentencepiece library.
"""

from __future__ import annotations

import codecs
import re
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONG_WORD = re.compile(r"(?s).{65}").match  # not worth a place in the cache
CHARS_AT_ONCE = 1 << 21
TABLE_BITS = 19
CACHED_WORDS = 400_000


def split_words(text: str) -> list[str]:
    """Words of a normalised text, each with the spaces before it."""
    if text.startswith(SPACE) and SPACE * 2 not in text and not text.endswith(SPACE):
        return [SPACE + word for word in text[1:].split(SPACE)]
    return WORD.findall(text)


def _one_mark_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("one_mark_per_byte", _one_mark_per_byte)


def _slots(keys: np.ndarray, multiplier: int) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(multiplier) >> np.uint64(64 - TABLE_BITS)).view(np.int64)


def _hash_tables(keys: np.ndarray, values: np.ndarray):
    """Hash tables that together hold every key; what finds its slot taken goes to the next table."""
    multiplier = 0x9E3779B97F4A7C15
    while len(keys):
        slot = _slots(keys, multiplier)
        table_keys, table_values = np.full(1 << TABLE_BITS, -2, np.int64), np.zeros(1 << TABLE_BITS, np.int32)
        table_keys[slot], table_values[slot] = keys, values
        yield multiplier, table_keys, table_values
        left = table_keys[slot] != keys
        keys, values, multiplier = keys[left], values[left], multiplier * 3 % 2 ** 64


class PieceModel:
    """A BPE model with byte fallback, read from a sentencepiece ``.model`` file."""

    def __init__(self, path: str):
        self.processor = library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = library.piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) for i in range(size)]
        self.byte_ids = np.array([i for i in range(size) if library.is_byte(i)], np.int32)
        words = {p: i for i, p in enumerate(pieces) if not special[i]}
        if len(self.byte_ids) != 256 or any(map(library.is_unused, range(size))):
            raise ValueError("the model must have byte fallback and no unused pieces")
        if any(re.search(f"[^{SPACE}]{SPACE}", w) for w in words):
            raise ValueError("the model must not have pieces that span words")
        self.end_id = library.eos_id()

        # Symbols are piece ids; single characters that are no piece but part of one get ids after them.
        symbols = dict(words)
        for char in sorted({c for w in words for c in w}):
            symbols.setdefault(char, size + len(symbols) - len(words))
        self.of_char = np.full(0x110000, -1, np.int32)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self.of_char[ord(text)] = symbol
        scores = np.array([library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        self.width = size + len(symbols) - len(words)
        pairs = {symbols[w[:i]] * self.width + symbols[w[i:]]: piece for w, piece in words.items()
                 for i in range(1, len(w)) if w[:i] in symbols and w[i:] in symbols}
        keys, into = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.tables = list(_hash_tables(keys, into))
        # A merge after which a better pair can appear beside the new symbol must happen one at a time.
        better = self.rank[into]
        self.alone = np.zeros(self.width, bool)
        for side in (keys // self.width, keys % self.width):
            inside = side < size
            self.alone[side[inside][better[inside] <= self.rank[side[inside]]]] = True

        texts = [b"" if s else p.replace(SPACE, " ").encode() for p, s in zip(pieces, special)]
        for value, i in enumerate(self.byte_ids):
            texts[i] = bytes([value])
        texts[library.unk_id()] = " ⁇ ".encode()
        self.texts = texts
        self.silent = {i for i in range(size) if library.is_control(i)}
        self.starts_word = [not s and p.startswith(SPACE) for p, s in zip(pieces, special)]
        self.cache: dict[str, bytes] = {}

    def _joined(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the symbols at and after ``at`` merge into, and the rank of that merge."""
        left, right = symbols[at].astype(np.int64), symbols[at + 1]
        keys = np.where((word[at] == word[at + 1]) & (left >= 0) & (right >= 0), left * self.width + right, -1)
        into = np.full(len(at), -1, np.int32)
        for multiplier, table_keys, table_into in self.tables:
            slot = _slots(keys, multiplier)
            hit = table_keys[slot] == keys
            into[hit] = table_into[slot[hit]]
        return into, np.where(into >= 0, self.rank[into], NEVER)

    def _merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; ``word`` numbers the word each symbol belongs to, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        into, ranks = np.full(len(symbols), -1, np.int32), np.full(len(symbols), NEVER, np.int32)
        into[:-1], ranks[:-1] = self._joined(symbols, word, np.arange(len(symbols) - 1))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(word))))
            final = best == NEVER
            done.append((symbols[final], word[final]))
            chosen = np.flatnonzero((ranks == best) & ~final)
            if len(chosen):
                # Of overlapping pairs, as in a run of one letter, every other one merges, from the left.
                run = np.flatnonzero(np.append(True, np.diff(chosen) != 1))
                within = np.arange(len(chosen)) - np.repeat(run, np.diff(np.append(run, len(chosen))))
                first = np.append(True, word[chosen][1:] != word[chosen][:-1])
                chosen = chosen[np.where(self.alone[into[chosen]], first, within % 2 == 0)]
                symbols[chosen] = into[chosen]
            keep = ~final
            keep[chosen + 1] = False
            at = (np.cumsum(keep) - 1)[chosen]
            symbols, word, into, ranks = symbols[keep], word[keep], into[keep], ranks[keep]
            # Only pairs beside a new symbol have changed.
            ranks[at] = NEVER
            changed = np.zeros(len(symbols) + 1, bool)
            changed[at] = changed[at - 1] = True
            at = np.flatnonzero(changed[:max(0, len(symbols) - 1)])
            into[at], ranks[at] = self._joined(symbols, word, at)
        symbols, word = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as the bytes of 32-bit integers."""
        text = "".join(words)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self.of_char[points]
        # Characters outside the vocabulary stand as negative code points until they turn into bytes.
        symbols = np.where(symbols < 0, -1 - points.astype(np.int64), symbols).astype(np.int32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        alone = {v: k for k, v in self._unmapped().items()}
        symbols, word = self._merge(symbols, word)
        odd = np.flatnonzero((symbols < 0) | (symbols >= len(self.texts)))
        if len(odd):
            chars = [chr(-1 - s) if s < 0 else alone[s] for s in symbols[odd].tolist()]
            raw = [np.frombuffer(c.encode(), np.uint8) for c in chars]
            counts = np.ones(len(symbols), np.int64)
            counts[odd] = [len(r) for r in raw]
            spread = np.repeat(np.isin(np.arange(len(symbols)), odd), counts)
            symbols, word = np.repeat(symbols, counts), np.repeat(word, counts)
            symbols[spread] = self.byte_ids[np.concatenate(raw)]
        ends = (4 * np.searchsorted(word, np.arange(len(words) + 1))).tolist()
        flat = symbols.astype(np.int32).tobytes()
        return [flat[a:b] for a, b in zip(ends, ends[1:])]

    @lru_cache(maxsize=1)
    def _unmapped(self) -> dict[str, int]:
        points = np.flatnonzero(self.of_char >= len(self.texts))
        return {chr(p): int(self.of_char[p]) for p in points}

    def encode(self, texts: list[str], add_end: bool = True) -> list[np.ndarray]:
        """The piece ids of each text, closed by the end id if ``add_end``."""
        end = np.array([self.end_id] * add_end, np.int32).tobytes()
        result: list[np.ndarray] = []
        at = 0
        while at < len(texts):
            # A few megabytes of text at a time keep the flat arrays small.
            split, chars = [], 0
            while at < len(texts) and (not split or chars < CHARS_AT_ONCE):
                split.append(split_words(self.processor.normalize(texts[at])))
                chars += len(texts[at])
                at += 1
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            known = self.cache
            new = list(set().union(*split).difference(known))
            if new:
                known.update(zip(new, self._encode_words(new)))
            for words in split:
                result.append(np.frombuffer(b"".join([*map(known.__getitem__, words), end]), np.int32))
            for word in filter(LONG_WORD, new):
                del known[word]
        return result

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids; control ids are silent, each broken byte becomes U+FFFD."""
        runs = [ids[:-1] if ids[-1:] == [self.end_id] else ids]
        if not self.silent.isdisjoint(runs[0]):  # a control id inside also ends a run of bytes
            runs = [list(run) for silent, run in groupby(ids, self.silent.__contains__) if not silent]
        text = "".join(b"".join(map(self.texts.__getitem__, run)).decode(errors="one_mark_per_byte") for run in runs)
        return text[1:] if any(self.starts_word[run[0]] for run in runs[:1] if run) else text


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, read once per process."""
    return PieceModel(path)


def with_piece_ids(docs: DataFrame, model_path: str, text_column: str = "text", ids_column: str = "ids",
                   add_end: bool = True) -> DataFrame:
    """Add each text's piece ids, closed by the end id if ``add_end``. A null text counts as empty."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids = piece_model(model_path).encode([t or "" for t in texts.to_pylist()], add_end)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int32()))
    return docs.withColumn(ids_column, encode(text_column))


def with_decoded_text(docs: DataFrame, model_path: str, ids_column: str = "ids",
                      text_column: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for. Null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        model = piece_model(model_path)
        return pa.array([model.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in ids], pa.string())
    return docs.withColumn(text_column, decode(ids_column))
