"""Vector search and SimHash groups against brute force."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shelflake.llm import queries, simhash, topk_search
from shelflake.llm.topk_search import quantized, top_k


def brute_top(vectors, queries_, k):
    found = set()
    for q, a in queries_:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q and len(a) == len(b))
        found |= {(q, rank + 1, v, -s) for rank, (s, v) in enumerate(scored[:k])}
    return found


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark, tables):
    r = random.Random(5)
    good = [(i, [r.uniform(-1, 1) for _ in range(6)]) for i in range(250)]
    good += [(i, good[7][1]) for i in range(300, 420)]  # one vector many times: ties
    odd = [(500, None), (501, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (502, [math.nan] * 6), (503, [math.inf] * 6), (504, [3.5, -2.5])]
    path = tables(embeddings=([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<float>, label int"))
    whole = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in [*good, odd[-1]]]
    got = {tuple(row) for row in queries.nearest_vectors(spark, path).collect()}
    assert got == brute_top(whole, [w for w in whole if w[0] % 100 == 0], 10)


def test_search_with_few_or_no_rows_and_huge_values(spark):
    rows = spark.createDataFrame([(0, [1e9]), (1, [-2e5]), (2, [1.0])], "id long, v array<double>")
    vectors = quantized(rows, "id", "v", 1)
    got = {tuple(r) for r in top_k(spark, vectors, vectors, 10).collect()}
    whole = [(0, [1_000_000_000]), (1, [-200_000]), (2, [1])]
    assert got == brute_top(whole, whole, 10)
    assert top_k(spark, vectors.where("false"), vectors, 3).count() == 0
    assert top_k(spark, vectors, vectors.where("false"), 3).count() == 0


def test_search_with_more_queries_than_a_block_and_a_pass(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERIES_PER_PASS", 1500)
    r = random.Random(8)
    asked = [(i, [r.randint(-9, 9) for _ in range(2)]) for i in range(3200)]
    others = asked[::40] + [(-i, [3, 4]) for i in range(1, 30)]
    frames = [spark.createDataFrame(rows, "vec_id long, vector array<long>") for rows in (asked, others)]
    got = [tuple(row) for row in top_k(spark, *frames, 4).collect()]
    assert len(got) == 4 * len(asked) and set(got) == brute_top(others, asked, 4)


def brute_groups(prints):
    parent = {i: i for i, _ in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in prints:
        for j, b in prints:
            if i < j and (a ^ b).bit_count() <= 2:
                a_root, b_root = sorted((root(i), root(j)))
                parent[b_root] = a_root
    return {i: root(i) for i, _ in prints}


def test_near_pairs_lose_none_and_chains_join(spark, tmp_path):
    r = random.Random(3)
    points = [r.getrandbits(64) for _ in range(60)]
    for at in list(points):  # chains of small steps from each point, and points three bits away
        for bits in (1, 2, 2, 3):
            for bit in r.sample(range(64), bits):
                at ^= 1 << bit
            points.append(at)
    signed = sorted({p - (p >> 63 << 64) for p in points})
    frame = spark.createDataFrame([(p,) for p in signed], "fp long")
    got = {tuple(row) for row in simhash.near_pairs(frame).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2}
    edges = spark.createDataFrame(list(got), "u long, v long")
    groups = brute_groups([(p, p & (2 ** 64 - 1)) for p in signed])
    found = simhash.connected_components(edges, str(tmp_path / "run"))
    assert {r_["u"]: r_["v"] for r_ in found.collect()} == {p: g for p, g in groups.items() if p != g}


def test_near_pairs_broadcast_no_exploded_rows(spark, tmp_path):
    spark.range(500).select(F.xxhash64("id").alias("fp")).write.parquet(str(tmp_path / "prints"))
    plan = simhash.near_pairs(spark.read.parquet(str(tmp_path / "prints")))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_of_odd_documents(spark, odd_documents):
    rows = queries.near_duplicate_groups(spark, odd_documents).collect()
    prints = [(r["doc_id"], int(r["fingerprint"], 16)) for r in rows]
    assert {r["doc_id"]: r["component_id"] for r in rows} == brute_groups(sorted(prints))
    assert dict(prints)[0] == dict(prints)[1] == dict(prints)[2] == 0


def test_fingerprint_by_definition():
    words = ["One", "two", "THREE", "two", "é", "x"] * 5
    shingles = [" ".join(words[i:i + 3]).replace("O", "o").replace("THREE", "three") for i in range(len(words) - 2)]
    hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(" \n".join(words)) == expected


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(3, "a b c d", 1), (2, "a b c d", 2), (7, "other words stand here", 3), (None, None, 4)],
                                 "doc_id long, text string, id int")
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["id"] for r in kept.collect()} == {2, 3, 4}
    assert simhash.one_per_group(docs.where("false")).count() == 0
