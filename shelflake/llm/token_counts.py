"""Exact token counts of every prefix, by dynamic programming instead of re-encoding.

Byte-pair encoding has a useful property: a sequence of tokens is the encoding
of its text exactly if every two neighbouring tokens are the encoding of theirs.
So the encoding of a prefix ends in the one token that fits behind the encoding
of a shorter prefix, and its count is that prefix's count plus one.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflake.llm.memo import BatchMemo, Memo

TEXTS_AT_ONCE = 128
PAIRS_KEPT = 1_000_003
LONG_WORD, FEW_WORDS = 500, 16
WHITE = re.compile("[\t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# How the byte-level alphabet writes the bytes that continue a character.
INNER_BYTES = [b + 162 if b < 161 else 323 if b == 173 else b for b in range(128, 192)]


class Lookup:
    """Finds the values of many whole-number keys at once; ``missing`` for a key without one."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: int):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], missing), missing

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.values[at], self.missing)


class PrefixCounter:
    """Counts the tokens of prefixes under a ``tokenizers`` BPE file; special strings in a text count as one token.

    Counts are kept as steps: by how much each further character changes the count.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.end = model["end_of_word_suffix"] or ""
        self.tokens = list(model["vocab"])
        number = {token: i for i, token in enumerate(self.tokens)}
        left, right, joined = np.array([(number[a], number[b], number[a + b]) for a, b in merges], np.int64).reshape(-1, 3).T
        rank = np.arange(len(merges))
        self.pair_rank = Lookup(left * len(number) + right, rank, len(merges))
        # Of each token the first merge that makes it: rank, left and right part. Single characters have rank -1.
        self.made = np.full((3, len(number)), -1)
        self.made[:, joined[::-1]] = np.array([rank, left, right])[:, ::-1]
        self.whole = np.full(len(number), -1, np.int8)
        self.pairs = np.full(PAIRS_KEPT, np.iinfo(np.int64).max)
        # Every beginning of a token, and the tokens it is itself: within a word, and at the end of one.
        self.beginnings = beginnings = {"": 0}
        for token in self.tokens:
            token = token.removesuffix(self.end)
            for end in range(1, len(token) + 1):
                beginnings.setdefault(token[:end], len(beginnings))
        self.forms = np.array([[number.get(s + end, -1) if s else -1 for s in beginnings] for end in ("", self.end)])
        self.form_lists = self.forms.tolist()
        letters = {c: i for i, c in enumerate(sorted({s[-1] for s in beginnings if s}), 1)}
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[list(map(ord, letters))] = list(letters.values())
        self.n_letters = len(letters) + 1
        self.longer = Lookup(np.array([beginnings[s[:-1]] * self.n_letters + letters[s[-1]] for s in beginnings if s]),
                             np.arange(1, len(beginnings)), 0)
        self.inner = np.zeros(0x110000, bool)
        self.inner[INNER_BYTES] = True
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.fits = Memo(lambda pair: bool(self._fit(*np.array(pair)[:, None])[0]))
        self.totals = Memo(lambda word: self._one_word_counts(word)[-1])
        self.words = BatchMemo(self._word_steps, limit=4_000_000)
        self.pieces = BatchMemo(self._piece_steps, limit=8_000_000)

    def _encodes_to_itself(self, token: str) -> bool:
        """Whether plain byte-pair merging of a token's text gives that token."""
        closed = bool(self.end) and token.endswith(self.end)
        symbols = list(token.removesuffix(self.end))
        if closed:
            symbols[-1] += self.end
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols == [token]

    def _new_pairs_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether two tokens in a row are how their joined text is encoded; the first may be -1, for none.

        They are unless some pair across their border merges before the tokens beside it are complete.
        """
        for token in np.unique(right[self.whole[right] < 0]).tolist():
            self.whole[token] = self._encodes_to_itself(self.tokens[token])
        fits = self.whole[right] > 0
        at = np.flatnonzero(fits & (left >= 0))
        left, right, limit = left[at], right[at], np.full(len(at), len(self.ranks))
        while len(at):
            good = self.pair_rank(left * len(self.tokens) + right) >= limit
            fits[at[~good]] = False
            (left_rank, _, inner), (right_rank, outer, _) = self.made[:, left], self.made[:, right]
            undo_left = left_rank > right_rank
            left, right = np.where(undo_left, inner, left), np.where(undo_left, right, outer)
            limit = np.where(undo_left, left_rank, right_rank + 1)
            more = good & (undo_left | (right_rank >= 0))
            at, left, right, limit = at[more], left[more], right[more], limit[more]
        return fits

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The same for pairs that mostly were asked for before: each place of ``pairs`` keeps the latest pair and its answer."""
        pair = left * len(self.tokens) + right
        kept = self.pairs[pair % PAIRS_KEPT]
        fits, new = (kept & 1).astype(bool), np.flatnonzero(kept >> 1 != pair)
        if len(new):
            pairs, back = np.unique(pair[new], return_inverse=True)
            found = self._new_pairs_fit(pairs // len(self.tokens), pairs % len(self.tokens))
            self.pairs[pairs % PAIRS_KEPT] = pairs * 2 + found
            fits[new] = found[back]
        return fits

    def _prefix_counts(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Token counts of the prefixes of words that each end with a space in ``text``.

        Element i of the second row is for the prefix before character i, taken as a whole
        word, and of the first row for that prefix if its word goes on. All words advance together.
        """
        letters = self.letter[text]
        lasts, counts = np.full((2, len(text)), -1), np.zeros((2, len(text)), np.int32)
        heads, begin, node, end = starts, *np.empty((3, 0), np.int64)
        while len(heads):
            # Beginnings of tokens that reach this far, longest first, each one letter longer now.
            begin, end = np.concatenate([begin, heads]), np.concatenate([end, heads])
            node = self.longer(np.concatenate([node, np.zeros(len(heads), np.int64)]) * self.n_letters + letters[end])
            alive = np.flatnonzero(node)
            begin, node, end = begin[alive], node[alive], end[alive] + 1
            tokens = self.forms[:, node]
            form, at = np.nonzero(tokens >= 0)
            fits = np.flatnonzero(self._fit(lasts[0, begin[at]], tokens[form, at]))[::-1]
            form, at = form[fits], at[fits]
            # Of several tokens that fit, the longest is written last and stays.
            lasts[form, end[at]] = tokens[form, at]
            counts[form, end[at]] = counts[0, begin[at]] + 1
            heads = heads + 1
            heads = heads[letters[heads] > 0]
        if np.count_nonzero(counts) < 2 * (len(text) - len(starts)):
            raise ValueError("the vocabulary lacks a character of the text")
        return counts[1]

    def _one_word_counts(self, word: str) -> list[int]:
        """The same for one word, letter by letter: array operations only pay when many words share them."""
        lasts, opened, closed, first = [-1], [0], [0], 0
        for end in range(1, len(word) + 1):
            while word[first:end] not in self.beginnings:
                first += 1
            reaching = [(start, self.beginnings.get(word[start:end], 0)) for start in range(first, end)]
            for form, counts in zip(self.form_lists, (opened, closed)):
                start, token = next(((start, form[node]) for start, node in reaching
                                     if form[node] >= 0 and self.fits[lasts[start], form[node]]), (None, None))
                if start is None:
                    raise ValueError(f"the vocabulary lacks {word[end - 1]!r}")
                counts.append(opened[start] + 1)
                if counts is opened:
                    lasts.append(token)
        return closed

    def _word_steps(self, words: list[str]) -> list[bytes]:
        """Steps of pre-tokenized words, at the ends of characters, not within their bytes."""
        text = np.frombuffer((" ".join(words) + " ").encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(sizes) - sizes
        counts, alone = np.zeros(len(text), np.int32), (sizes > LONG_WORD) | (len(words) < FEW_WORDS)
        short = np.repeat(~alone, sizes)
        counts[short] = self._prefix_counts(text[short], np.cumsum(sizes[~alone]) - sizes[~alone])
        for i in np.flatnonzero(alone).tolist():
            counts[starts[i]:starts[i] + sizes[i]] = self._one_word_counts(words[i])
        for word, start in zip(words, starts.tolist()):
            if word[0] == "'" and len(word) == 3 and word.isascii():  # part of a contraction such as "'re" is split in another way than the whole
                counts[start + 2] = self._tokens(word[:2])
        ends = ~self.inner[text]
        steps = np.diff(counts[ends], prepend=np.int32(0)).tobytes()
        bounds = (np.append(np.cumsum(ends)[starts] - 1, np.count_nonzero(ends)) * 4).tolist()
        return [steps[start + 4:end] for start, end in zip(bounds, bounds[1:])]

    def word_prefix_tokens(self, word: str) -> list[int]:
        """Token counts of the prefixes of one pre-tokenized word, each taken as a whole word."""
        return np.cumsum(np.frombuffer(self.words.joined([word]), np.int32)).tolist()

    def _tokens(self, normal: str) -> int:
        return sum(self.totals[word] for word, _ in self.split(normal))

    def _normal_steps(self, normal: str) -> np.ndarray:
        """Steps of a normalized text."""
        steps, parts = np.zeros(len(normal), np.int32), self.split(normal)
        if parts:
            words, spans = zip(*parts)
            starts, ends = np.fromiter(chain.from_iterable(spans), np.int64, 2 * len(spans)).reshape(-1, 2).T
            border = np.zeros(len(normal) + 1, np.int8)
            border[starts] += 1
            border[ends] -= 1
            steps[np.cumsum(border[:-1], dtype=np.int8) > 0] = np.frombuffer(self.words.joined(words), np.int32)
        return steps

    def _plain_counts(self, text: str) -> list[int]:
        """Token counts of the prefixes of 1, 2, ... characters of a text, with special strings read as any other."""
        normal = self.normalize(text)
        whole = np.cumsum(self._normal_steps(normal)).tolist()
        if len(normal) == len(text) and is_normalized("NFC", text):
            return whole
        # Characters that normalization joins or splits: go by visible characters, which it never joins.
        starts, counts, before = [s for _, (s, _) in self.split(normal)], [], 0
        for visible in regex.findall(r"\X", text):
            for end in range(1, len(visible) + 1):
                part = self.normalize(visible[:end])
                after = before + len(part)
                if normal[before:after] == part:
                    counts.append(whole[after - 1] if after else 0)
                    continue
                # The prefix ends in other characters than the whole text has there: encode its last word again.
                word = max(0, bisect_right(starts, max(0, before - 1)) - 1)
                if word and normal[starts[word] - 1] == "'":
                    word -= 1
                start = min(starts[word], before) if starts else 0
                counts.append((whole[start - 1] if start else 0) + self._tokens(normal[start:before] + part))
            before = after
        return counts

    def _careful_steps(self, piece: str) -> bytes:
        """Steps of one piece that may hold special strings or change its length when normalized."""
        counts, total, at = [0], 0, 0
        for special in self.special.finditer(piece):
            plain = [0, *self._plain_counts(piece[at:special.end() - 1])]
            counts += [total + n for n in plain[1:]]
            total += plain[special.start() - at] + 1
            counts.append(total)
            at = special.end()
        counts += [total + n for n in self._plain_counts(piece[at:])]
        return np.diff(np.array(counts, np.int32), prepend=np.int32(0)).tobytes()

    def _piece_steps(self, pieces: list[str]) -> list[bytes]:
        """Steps of texts without white space, each after a 0 for the space before it; counted as one text, which is faster."""
        joined = " ".join(pieces)
        if "" in pieces or self.special.search(joined):
            plain = [p for p in pieces if p and not self.special.search(p)]
            joined = " ".join(plain)
        else:
            plain = pieces
        normal = self.normalize(joined)
        sizes = list(map(len, normal.split(" ")))
        if len(sizes) != len(plain):
            return list(map(self._careful_steps, pieces))
        steps = b"\0" * 4 + self._normal_steps(normal).tobytes()
        ends = (np.cumsum(np.array(sizes) + 1) * 4).tolist()
        found = [steps[start:end] for start, end in zip([0, *ends], ends)]
        if plain is pieces and sizes == list(map(len, pieces)) and is_normalized("NFC", joined):
            return found
        easy = {p: f for p, f, size in zip(plain, found, sizes) if size == len(p) and is_normalized("NFC", p)}
        return [easy.get(p) or self._careful_steps(p) for p in pieces]

    def prefix_tokens_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ``prefix_tokens`` of all texts in a row, and where each text's begin, with the end of the last."""
        steps = np.frombuffer(self.pieces.joined(WHITE.sub(" ", " ".join(texts)).split(" ")), np.int32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        offsets = np.append(0, np.cumsum(sizes))
        counts = np.cumsum(steps, dtype=np.int32)
        return counts - np.repeat(counts[offsets[:-1]], sizes), offsets

    def prefix_tokens(self, text: str) -> np.ndarray:
        """Token counts of all prefixes of a text: element i is that of its first i characters."""
        return self.prefix_tokens_of([text])[0]

    def cut(self, text: str, counts: np.ndarray, max_tokens: int) -> str:
        """The longest prefix with at most ``max_tokens`` tokens that cuts no visible character and no special string."""
        fits = counts <= max_tokens
        if fits[-1]:
            return text
        for special in self.special.finditer(text):
            fits[special.start() + 1:special.end()] = False
        last = int(np.flatnonzero(fits)[-1])
        end = 0
        for visible in regex.finditer(r"\X", text):
            if visible.end() > last:
                break
            if fits[visible.end()]:
                end = visible.end()
            if visible.end() == last:
                break
        return text[:end].rstrip()


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter for the file at ``path``, built once per process."""
    return PrefixCounter(path)


def with_prefix_tokens(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Add ``prefix_tokens``: element i, from 0, counts the tokens of the first i characters, the last all of them.

    A null text counts as empty, which is ``[0]``. The tokenizer must drop white
    space between words, so that no token spans two pieces.
    """
    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = prefix_counter(tokenizer_path)
        for texts in batches:
            # The counts take more room than the texts, so few of them are held at once.
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                counts, offsets = counter.prefix_tokens_of([t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()])
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(counts, pa.int32()))
    return docs.withColumn("prefix_tokens", count(text_column))


def token_total() -> F.Column:
    """The token count of the whole text, from ``prefix_tokens``."""
    return F.element_at("prefix_tokens", -1).cast("long")


def within_budget(text_column: str, max_tokens: int, tokenizer_path: str) -> F.Column:
    """The longest prefix with at most ``max_tokens`` tokens, from ``prefix_tokens``; null for a null text.

    The cut may fall within a word, but not within a visible character or a special
    string, and white space before it goes.
    """
    @F.arrow_udf("string")
    def cut(texts: pa.Array, prefix_tokens: pa.Array) -> pa.Array:
        counter = prefix_counter(tokenizer_path)
        return pa.array([text and counter.cut(text, counts.values.to_numpy(), max_tokens)
                         for text, counts in zip(texts.to_pylist(), prefix_tokens)], pa.string())
    return cut(text_column, "prefix_tokens")
