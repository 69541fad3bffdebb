"""Encoders, counters and packing against the tokenizer libraries."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import regex
import sentencepiece
from tokenizers import Tokenizer

from shelflake.llm import packing, piece_tokens, queries, token_counts
from tests.llm.conftest import ODD_TEXTS


def random_texts(n, seed=1):
    r = random.Random(seed)
    return ["".join(r.choice("aeitonsrh  ethe\n.,-=0159éß'日🎉\t_") for _ in range(r.randint(0, 60))) for _ in range(n)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_ids_equal_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model, library = piece_tokens.PieceModel(path), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for t in ODD_TEXTS] + random_texts(2000) + ["aaaaaaa" * 9, "tttthhhheeee", "=====----"]
    ids = [i.tolist() for i in model.encode(texts, add_end=False)]
    assert ids == library.encode(texts)
    r = random.Random(2)
    ids += [[r.choice((0, 1, 2, 35, r.randint(3, 258), r.randint(259, 31999))) for _ in range(9)] for _ in range(2000)]
    assert [model.decode(i) for i in ids] == [library.decode(i) for i in ids]


def test_piece_digests(spark, odd_documents, tokenizer_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    rows = queries.piece_token_digests(spark, odd_documents).collect()
    for row in rows:
        ids = library.encode(ODD_TEXTS[row["doc_id"]] or "", add_eos=True)
        assert tuple(row)[1:] == (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids)))
    assert len(rows) == len(ODD_TEXTS)


def test_token_counts_equal_the_library(spark, odd_documents, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = queries.document_token_counts(spark, odd_documents).collect()
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len(text.encode()), n, n > 2048)
    assert len(rows) == len(ODD_TEXTS)
    counter = token_counts.PrefixCounter(path)
    made_up = ["it're 've!", "'re\u0301 x'l\u0323l", "a<|endoftext|>b's<|endoftext|>", "e\u0301a\u0300\u0323z", "\u1112\u1161\u11ab\u1100", "İé日本\u3000語"]
    for text in random_texts(1000, 4) + made_up:
        expected = [len(library.encode(text[:end], add_special_tokens=False).ids) for end in range(len(text) + 1)]
        assert counter.prefix_tokens(text).tolist() == expected, text


def test_every_prefix_of_a_word(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PrefixCounter(path)
    for word in ("internationalisation", "thethethethe", "zzzzzzz", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa"):
        expected = [len(library.encode(word[:i + 1], add_special_tokens=False).ids) for i in range(len(word))]
        assert counter.word_prefix_tokens(word) == expected


def test_new_words_of_a_text_are_split_together(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, counter, calls = Tokenizer.from_file(path), token_counts.PrefixCounter(path), []
    split = counter.split
    counter.split = lambda text: calls.append(text) or split(text)
    text = " ".join(f"Wor{chr(97 + i % 26)}{chr(97 + i // 26)}é, l'{i}" for i in range(400))
    counts = counter.prefix_tokens(text)
    assert len(calls) < 20
    for end in range(0, len(text) + 1, 7):
        assert counts[end] == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_new_words_of_many_texts_advance_together(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library, counter, calls = Tokenizer.from_file(path), token_counts.PrefixCounter(path), []
    advance = counter.longer
    counter.longer = lambda keys: calls.append(len(keys)) or advance(keys)
    made_up = ["'\x1c\x1co", "", "  ", "e\u0301t\u0323", "<|endoftext|>x", "thanering" * 70, "日本語テキスト" * 40]
    texts = random_texts(600, 7) + made_up
    counts, offsets = counter.prefix_tokens_of(texts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert counts[start:end].tolist() == expected, text
    # A call for each letter of the longest words, not for each word.
    assert len(calls) < 700


def test_truncation_to_a_budget(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["one two\nthree four", "", None, "吾輩は猫である。名前はまだ無い。" * 8, "unbreakable" * 200, "e\u0301a\u0300" * 40,
             "we're they'll it's", "İSTANBUL ΣΑΣ 🎉👩‍👩‍👧 \t end\n", *random_texts(300, 5)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = token_counts.with_prefix_tokens(docs, path)
    for budget in (0, 3, 20):
        kept = counted.select("text", token_counts.within_budget("text", budget, path)).collect()
        for text, got in kept:
            if text is None:
                assert got is None
                continue
            ends = [0, *(m.end() for m in regex.finditer(r"\X", text))]
            fits = [e for e in ends if len(library.encode(text[:e], add_special_tokens=False).ids) <= budget]
            assert text.startswith(got) and got.rstrip() == text[:fits[-1]].rstrip(), (budget, text, got)
    kept = [r[0] for r in counted.select(token_counts.within_budget("text", 3, path)).limit(3).collect()]
    assert kept == ["one two\nthree", "", None]


def check_packing(rows, texts, library, size=1024):
    by_doc, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(by_doc) == sorted(texts)
    for doc, pieces in by_doc.items():
        ids = np.array([*library.encode(texts[doc] or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for i, p in enumerate(sorted(pieces, key=lambda p: p["piece"])):
            assert (p["piece"], p["start"]) == (i, at) and (i == 0 or p["length"] == size)
            assert p["ids_crc32"] == zlib.crc32(ids[at:at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= size
    return len(filled)


def test_packing_odd_documents(spark, odd_documents, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    check_packing(queries.packed_documents(spark, odd_documents).collect(), dict(enumerate(ODD_TEXTS)), library)


def test_packing_real_lengths(spark, tokenizer_dir):
    library = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = queries.packed_documents(spark, path).collect()
    least = -(-sum(r["length"] for r in rows) // 1024)
    assert check_packing(rows, texts, library) <= least * 1.02 + 1


def test_byte_ids_equal_the_library(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), packing.ByteEncoder(path)
    r = random.Random(6)
    spaces = ["".join(r.choice("     ab.\u00a0\u00a0\t\n\u3000\x1c\u200b9é") for _ in range(r.randint(0, 12))) for _ in range(5000)]
    for text in [t or "" for t in ODD_TEXTS] + random_texts(2000, 8) + spaces:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_fills_every_rank_once():
    r = random.Random(1)
    for _ in range(30):
        counts = Counter(r.randint(1, 64) for _ in range(r.randint(1, 500)))
        room = Counter()
        ranks = defaultdict(list)
        for length, first, number, sequence, each, _ in packing.plan(counts, 64):
            ranks[length] += range(first, first + number)
            for i in range(number):
                room[sequence + i // each] += length
        assert {n: sorted(x) for n, x in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
        assert max(room.values()) <= 64
