"""The quality classifier on held-out labels, and odd inputs."""

import os

from shelflake.llm import quality, queries


def test_held_out_accuracy(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality")
    rows = (queries.document_quality(spark, path).where("held_out").join(labels, "doc_id")
            .select("score", "predicted", "quality").toPandas())
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.85
    assert (rows.predicted == rows.quality).mean() > 0.85


def test_odd_texts_and_no_labels(spark, odd_documents):
    docs = spark.read.parquet(f"{odd_documents}/documents.parquet")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality.with_quality(docs, quality.train(docs, none)).collect()} == {0.5}
    some = spark.createDataFrame([(7, 0), (11, 1), (1, 1), (0, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.with_quality(docs, quality.train(docs, some)).collect()}
    assert all(0 < s < 1 for s in scores.values())
    assert scores[0] == scores[1] == scores[2] and scores[5] == scores[6] and scores[7] < scores[11]
