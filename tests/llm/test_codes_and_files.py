"""Vector codes, manifests and token files against brute force."""

import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelflake.llm import manifest, queries, token_files, vector_codes
from tests.llm.conftest import ODD_TEXTS


def test_codes_equal_plain_lloyd(spark, tables):
    r = random.Random(4)
    rows = [(i, [r.gauss(0, 1) for _ in range(32)], r.choice((None, 1, 2))) for i in range(300)]
    rows += [(i, rows[5][1], 3) for i in range(300, 500)]  # one vector many times
    odd = [(-5, None, 1), (-4, [None] + [0.0] * 31, 1), (-3, [math.nan] * 32, 1), (-2, [math.inf] * 32, None)]
    path = tables(embeddings=(rows + odd, "vec_id long, embedding array<float>, label int"))
    parts = np.array([[math.floor(256 * float(np.float32(x))) for x in v] for _, v, _ in rows]).reshape(len(rows), 16, 2)
    books = parts[:64].swapaxes(0, 1).copy()

    def distances():
        return ((parts[:, :, None] - books[None]) ** 2).sum(-1)
    for _ in range(2):
        nearest = distances().argmin(-1)
        for position in range(16):
            for entry in range(64):
                members = parts[nearest[:, position] == entry, position]
                if len(members):
                    books[position, entry] = members.sum(0) // len(members)
    codes, errors = distances().argmin(-1), distances().min(-1).sum(1)
    per_label = {label: sum(int(e) for e, row in zip(errors, rows) if row[2] == label) for label in (None, 1, 2, 3)}
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = {(i, bytes(code.tolist()).hex(), int(error), per_label[label], digest)
                for (i, _, label), code, error in zip(rows, codes, errors)}
    assert {tuple(row) for row in queries.vector_code_errors(spark, path).collect()} == expected


def test_codebooks_of_few_vectors_and_of_a_wrong_length(spark):
    few = spark.createDataFrame([(2, [8, 8]), (1, [0, 0]), (1, [0, 0]), (None, [9, 9])], "vec_id long, vector array<long>")
    books = vector_codes.learn_codebooks(few, parts=2, rounds=3)
    assert books[:, :, 0].tolist() == [[0, 0, 8, 9]] * 2
    assert [bytes(r["coded"]["code"]) for r in vector_codes.with_codes(few.where("vec_id = 2"), books).collect()] == [b"\2\2"]
    with pytest.raises(ValueError):
        vector_codes.learn_codebooks(few, parts=3)


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of some digests, and for each the digests beside its way up."""
    ways, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            run = nodes[a:a + 3]
            for j in range(len(run)):
                for leaf in under[a + j]:
                    ways[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
        nodes, under = [h(*nodes[a:a + 3]) for a in runs], [sum(under[a:a + 3], []) for a in runs]
    return nodes[0], ways


def test_proofs_equal_a_plain_tree(spark):
    # One group that takes three levels of blocks, small ones, and one without a name.
    sizes = {None: 4, "": 1, "a": 2, "é": 3, "z": 9, "big": manifest.BLOCK ** 2 + 5, "日": 28}
    rows = [(g, i, h(f"{g}{i}"), f"own {i}") for g, n in sizes.items() for i in range(n)]
    rows += [("a", 1, h("a1"), "again"), ("a", None, h("none"), "no id")]
    random.Random(1).shuffle(rows)
    records = spark.createDataFrame(rows, "kind string, id long, leaf string, root string")
    got = manifest.with_proofs(records.withColumnRenamed("root", "tree"), "kind", "id", "leaf").collect()
    order = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    groups = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order}
    trees = {g: plain_tree([r[2] for r in own]) for g, own in groups.items()}
    root, above = plain_tree([trees[g][0] for g in order])
    expected = {(g, r[1], r[2], trees[g][0], root, tuple(way + above[order.index(g)]))
                for g, own in groups.items() for r, way in zip(own, trees[g][1])}
    assert {(r["kind"], r["id"], r["leaf"], r["subroot"], r["root"], tuple(map(tuple, r["siblings"]))) for r in got} == expected
    assert len(got) == len(rows) and {r["tree"] for r in got} == {r[3] for r in rows}


def test_damaged_documents_fail_their_proof(spark, tables):
    texts = [(i, f"s{i % 3}" if i % 4 else None, "en", None, t) for i, t in enumerate([*ODD_TEXTS, "two\nlines", "a\nb", "c\nd"])]
    path = tables(documents=(texts, "doc_id long, source string, lang string, n_chars long, text string"))
    rows = queries.document_proofs(spark, path).collect()
    damaged = {i for i, *_, t in texts if t and "\n" in t and zlib.crc32(str(i).encode()) % 2 == 0}
    assert damaged and {r["doc_id"] for r in rows if not r["verified"]} == damaged
    assert len(rows) == len(texts) and len({r["root"] for r in rows}) == 1
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["leaf"] == h("1:1", "2:s1", "2:en", "-", "0:")


def test_ascending_lists_give_every_entry():
    r = np.random.default_rng(2)
    for count, reach in ((0, 1), (1, 5), (5, 0), (1000, 10), (1000, 10 ** 9), (300, 2 ** 62)):
        values = np.sort(r.integers(-reach, reach + 1, count))
        data = token_files.AscendingList.pack(values)
        stored = token_files.AscendingList(data)
        assert stored.all().tolist() == values.tolist() == [stored[i] for i in range(len(stored))]
    assert len(token_files.AscendingList.pack(np.arange(10_000) * 1000)) < 10_000 * 12 / 8 + 64 * 8 + 10_000 / 16


def test_token_files_come_back_in_order(spark, tmp_path, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = [(i * 7 - 20, t) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id"), (1, "same id"), (1, "another"), (1, "same id")]
    random.Random(3).shuffle(docs)
    out = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame(docs, "doc_id long, text string"), out, path, 2, file_tokens=50)
    got = [(r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4").tolist())
           for r in token_files.read_token_files(spark, out).orderBy("start").collect()]
    expected, start = [], 0
    for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0, d[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((key, start, ids))
        start += len(ids)
    assert got == expected
    stored = [token_files.TokenFile(file.content) for file in spark.read.format("binaryFile").load(out)
              .where(F.col("length") > token_files.RANGE_END).collect()]
    assert len(stored) > 3
    single = {(key, tuple(file[i].tolist())) for file in stored for i, key in enumerate(file.document_ids())}
    assert single == {(key, tuple(ids)) for key, _, ids in expected}


def test_document_token_files(spark, odd_documents):
    rows = queries.document_token_files(spark, odd_documents).orderBy("doc_id").collect()
    assert [r["doc_id"] for r in rows] == list(range(len(ODD_TEXTS)))
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert rows[0]["n_tokens"] == 1 and rows[0]["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes())
