"""Repeated passages against a search of every string in every text."""

import hashlib
import os
import random

from shelflake.llm import queries, repeated_passages
from shelflake.llm.staging import new_run_dir
from tests.llm.conftest import ODD_TEXTS


def brute(texts, length=50):
    """``{id: (bytes, removed, spans, digest)}`` by looking up every string."""
    first, result = {}, {}
    data = {i: (t or "").encode() for i, t in texts}
    for i in sorted(data):
        for p in range(len(data[i]) - length + 1):
            first.setdefault(data[i][p:p + length], i)
    for i, d in data.items():
        gone = [False] * len(d)
        for p in range(len(d) - length + 1):
            if first[d[p:p + length]] < i:
                gone[p:p + length] = [True] * length
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        result[i] = (len(d), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def check(spark, path):
    texts = [tuple(r) for r in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: tuple(r)[1:] for r in queries.repeated_passages_removed(spark, path).collect()}
    assert got == brute(texts)


def test_odd_documents(spark, odd_documents):
    check(spark, odd_documents)


def test_passages_of_about_the_least_length(spark, tables):
    r = random.Random(9)
    source = "".join(r.choice("abcdé ") for _ in range(3000))
    texts = [source]
    for _ in range(150):  # pieces of one text, some too short, between other letters
        at, n = r.randrange(2900), r.choice((30, 48, 49, 50, 51, 52, 60, 75, 100, 160))
        texts.append("".join(r.choice("uvwxyz") for _ in range(r.randint(0, 40))) + source[at:at + n]
                     + "".join(r.choice("uvwxyz") for _ in range(r.randint(0, 40))) + source[at:at + r.randint(10, 90)])
    texts += ["ab" * 60, "ab" * 25, "a" * 200, "a" * 49, "a" * 50, ODD_TEXTS[11]]
    order = r.sample(range(len(texts)), len(texts))
    check(spark, tables(documents=(list(zip(order, texts)), "doc_id long, text string")))


def test_very_common_passages(spark, tables, monkeypatch):
    monkeypatch.setattr(repeated_passages, "COMMON_SAMPLE", 1.0)
    r = random.Random(4)
    phrase = "Words that nearly every one of these texts has in common, again and again. "
    texts = ["".join(r.choice("uvwxyz") for _ in range(r.randint(0, 90))) + phrase * r.choice((0, 1, 1, 1, 3))
             + "".join(r.choice("uvwxyz") for _ in range(r.randint(0, 90))) for _ in range(200)]
    path = tables(documents=(list(enumerate(texts)), "doc_id long, text string"))
    docs = spark.read.parquet(f"{path}/documents.parquet").selectExpr("doc_id as id", "cast(text as binary) as text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert repeated_passages._common_grams(docs, 50, new_run_dir(spark, "test"))[0]
        check(spark, path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_real_documents(spark):
    check(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
