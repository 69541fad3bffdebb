"""The whole pipeline on a few documents made up for the test, and each stage's effect."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from shelflake.llm import simhash
from shelflake.llm.url_rules import Rule, judge_urls


def test_stages_keep_columns_and_take_effect(spark):
    passage = "This passage is long enough to count as repeated text between two documents. "
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "First document. " + passage, "en", "a", 1), (2, passage + "Über den zweiten Text.", "en", "b", 1),
            (3, "the password = hunter22 stays hidden", "en", "a", 1), (4, None, None, None, None), (None, "no id", "en", "a", 5)]
    docs = spark.createDataFrame(rows, columns)
    cut = pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.schema.names == docs.schema.names
    assert {(r["doc_id"], r["text"], r["n_chars"]) for r in cut.collect() if r["doc_id"] == 2} == {(2, "Über den zweiten Text.", 22)}
    hidden = {r["doc_id"]: r["text"] for r in pipeline.hide_secrets(spark, docs, "").collect()}
    assert hidden == {r[0]: r[1] for r in rows} | {3: "the [REDACTED] stays hidden"}
    assert pipeline.pack_sequences(spark, docs, "").count() == 5


def test_pipeline_runs_on_whole_tables(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    packed = pipeline.run(spark, path)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    ids = {r["doc_id"] for r in packed.collect()}
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    good = [d for d, q in labels.items() if q == 1]
    assert sum(d in ids for d in good) > 0.7 * len(good)


def test_stages_survive_repeated_rows_and_clashing_names(spark, tables):
    text = "one two three four five six seven eight nine ten"
    names = ("kept_id", "repeated", "_id", "id", "_spans", "spans", "hash", "score", "_text", "match", "row", "others", "text_hash", "first", "doc")
    rows = [(i, t, *(f"{n} {i}" for n in names)) for i, t in
            ((1, text), (1, text), (2, text), (2, "password = hunter22 is here"), (3, None), (3, None), (None, "other words"), (4, ""))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    path = tables(labels=([(1, 1), (2, 0)], "doc_id long, quality int"))
    kept = pipeline.drop_near_duplicates(spark, docs, path)
    assert sorted(((r["doc_id"] or 0), r["text"]) for r in kept.collect()) == [
        (0, "other words"), (1, text), (2, "password = hunter22 is here"), (3, None)]
    for name, stage in pipeline.STAGES[:-1]:
        assert stage(spark, docs.where("false"), path).count() == 0
        out = stage(spark, docs, path)
        assert out.schema.simpleString() == docs.schema.simpleString()
        assert all(r[n] == f"{n} {r['doc_id']}" for r in out.collect() for n in names), name
    assert pipeline.pack_sequences(spark, docs, path).count() == len(rows)
    assert pipeline.pack_sequences(spark, docs.where("false"), path).count() == 0
    assert "match" in judge_urls(docs.withColumn("url", F.lit("http://a.net/")), [Rule("block", "net")]).columns


def test_near_duplicate_stage_broadcasts_no_lookup_rows(spark, odd_documents, monkeypatch):
    plans, components = [], simhash.connected_components

    def noted(edges, run_dir):
        plans.append(edges._jdf.queryExecution().executedPlan().toString())
        return components(edges, run_dir)
    monkeypatch.setattr(simhash, "connected_components", noted)
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet")
    assert pipeline.drop_near_duplicates(spark, docs, odd_documents).count() > 0
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]


def test_near_duplicates_broadcast_no_row_per_document(spark, odd_documents):
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet")
    for kept, kind in ((pipeline.drop_near_duplicates(spark, docs, odd_documents), "LeftSemi"),
                       (simhash.simhash_groups(docs), "Inner")):
        plan = kept._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join " in line]
        assert "SortMergeJoin" in joins[0] and kind in joins[0], plan
