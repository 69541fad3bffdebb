"""From raw documents to packed training sequences.

Each stage is ``stage(spark, docs, tables_dir)`` and returns the documents it
keeps, with the same columns; the last returns the packed pieces. A stage's result
is stored before the next one starts, so work that was done is never repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import packing, quality, queries, repeated_passages, secret_scan, simhash
from shelflake.llm.staging import new_run_dir, read_columns, stage


def _bare(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in ``others``, where no name can get in a stage's way."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias(""), *others).alias("others"))


def _restored(bare: DataFrame, docs: DataFrame, text: F.Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with ``text`` in place of theirs, and its length where the table keeps one."""
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if text is not None:
        bare = bare.withColumn("text", text)
        if "n_chars" in columns:
            columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return bare.select(*(value.alias(c) for c, value in columns.items()))


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the quality labels doesn't reject.

    Null and empty texts are judged like any other; equal rows stay or go together.
    """
    labels = read_columns(spark, tables_dir, "labels", "doc_id", "quality").where(~queries.held_out())
    scored = quality.with_quality(_bare(docs), quality.train(docs, labels))
    return _restored(scored.where(F.col("score") >= queries.GOOD_SCORE), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies; of equal rows, and of all texts without words, one stays."""
    return simhash.one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; characters cut in half go too.

    Null texts stay null. Rows without an id, and rows that share one, don't count as earlier than each other.
    """
    found = repeated_passages.with_repeated_spans(_bare(docs))
    whole = F.replace(F.make_valid_utf8(repeated_passages.kept_bytes().cast("string")), F.lit("�"), F.lit(""))
    return _restored(found, docs, F.when(F.size("repeated") > 0, whole).otherwise(F.col("text")))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their credentials replaced by a mark; null texts stay null, and every row stays."""
    return _restored(secret_scan.redact(_bare(docs)), docs, F.col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in pieces, and each piece's place in a training sequence."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pieces_of(docs.select("doc_id", "text"), path, queries.SEQUENCE_END, queries.SEQUENCE_TOKENS)
    return packing.best_fit(pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage over the whole ``documents`` table; returns the packed pieces."""
    run_dir = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), run_dir, name.replace(" ", "-"))
    return docs
