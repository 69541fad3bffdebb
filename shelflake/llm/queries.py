"""Jobs over whole tables: each reads its table from ``tables_dir`` and returns one row per input row or finding."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import (
    manifest, packing, piece_tokens, quality, repeated_passages, secret_scan, simhash, sketches, token_counts,
    token_files, topk_search, vector_codes,
)
from shelflake.llm.staging import new_run_dir, read_columns, stage
from shelflake.llm.url_rules import Rule, judge_urls

SEQUENCE_TOKENS = 1024
SEQUENCE_END = 2
GOOD_SCORE = 0.3
LONG_TEXT_TOKENS = 2048
URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches, by integer inner product, of every hundredth vector among all others."""
    vectors = topk_search.quantized(read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding"),
                                    "vec_id", "embedding", 1024)
    return topk_search.top_k(spark, vectors.where("vec_id % 100 = 0"), vectors, 10)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its near-duplicate group."""
    groups = simhash.simhash_groups(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page, and by which rule."""
    return judge_urls(read_columns(spark, tables_dir, "pages", "page_id", "url"), URL_RULES).drop("url")


def piece_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: how many SentencePiece ids it has, and digests of the ids and of the text they decode to."""
    path = _tokenizer("piece_bpe_32k.model", tokenizer_dir)
    docs = piece_tokens.with_piece_ids(read_columns(spark, tables_dir, "documents", "doc_id", "text"), path)
    return piece_tokens.with_decoded_text(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats 50 bytes or more of earlier documents, and a digest of the rest."""
    docs = repeated_passages.with_repeated_spans(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("repeated", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.cast("long").alias("n_removed"), F.size("repeated").cast("long").alias("n_spans"),
        F.sha2(repeated_passages.kept_bytes("text"), 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it has more tokens than a long text may have."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    counted = token_counts.with_prefix_tokens(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return (counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                           token_counts.token_total().alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > LONG_TEXT_TOKENS))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the credentials of each kind found in it, and where all reported parts stand."""
    found = secret_scan.credential_spans(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.BASE))

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return (found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(F.col("id").alias("doc_id"), *(number(i).alias(f"n_{k}") for i, k in enumerate(secret_scan.BASE)),
                    F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                    secret_scan.spans_text(F.col("spans")).alias("spans")))


def document_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy, and its likeness to the copy and to its neighbour.

    The edited copy ends in the beginning of the next document instead of its own last third.
    """
    text = F.coalesce("text", F.lit(""))
    docs = (read_columns(spark, tables_dir, "documents", "doc_id", "text")
            .select("doc_id", text.alias("text"), sketches.sketch(text).alias("sketch")))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - cut), F.substring("next.text", F.lit(1), cut))
    rows = (sketches.with_next_row(docs, "doc_id", ["text", "sketch"]).withColumn("edited", edited)
            .withColumn("edited_sketch", sketches.sketch(F.col("edited"))))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        sketches.sketch_text(F.col("sketch")).alias("fingerprint"),
        sketches.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document's tokens goes in training sequences of ``SEQUENCE_TOKENS``."""
    pieces = packing.pieces_of(read_columns(spark, tables_dir, "documents", "doc_id", "text"),
                               _tokenizer("byte_bpe_50k.json", tokenizer_dir), SEQUENCE_END, SEQUENCE_TOKENS)
    return packing.best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed fifth of all documents, never trained on."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score from a classifier trained on the labels outside the held-out fifth."""
    docs = read_columns(spark, tables_dir, "documents", "doc_id", "text")
    weights = quality.train(docs, read_columns(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out()))
    return (quality.with_quality(docs, weights).withColumn("held_out", held_out())
            .select("doc_id", "held_out", "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back: where each one starts, its length and a checksum."""
    path = f"{new_run_dir(spark, 'document-tokens')}/files"
    token_files.write_token_files(read_columns(spark, tables_dir, "documents", "doc_id", "text"), path,
                                  _tokenizer("byte_bpe_50k.json", tokenizer_dir), SEQUENCE_END)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof against the root of a manifest, and whether a copy that lost its line feeds still passes.

    Half of the copies, picked by a checksum of the id, have their line feeds deleted; the others are checked as they are.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    leaf = manifest.record_digest(*map(F.col, columns))
    changed = manifest.record_digest(*map(F.col, columns[:-1]), F.replace("text", F.lit("\n"), F.lit("")))
    damaged = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.coalesce(F.contains("text", F.lit("\n")), F.lit(False))
    leaves = (read_columns(spark, tables_dir, "documents", *columns)
              .select("doc_id", "source", leaf.alias("leaf"), F.when(damaged, changed).alias("changed")))
    proofs = manifest.with_proofs(leaves, "source", "doc_id", "leaf")
    beside = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select("doc_id", "leaf", "subroot", "root", manifest.digest(beside).alias("proof_sha256"),
                         manifest.folded_root(F.coalesce("changed", "leaf"), F.col("siblings")).alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def vector_code_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as a code of 16 bytes, what the code gets wrong, and the errors summed up per label."""
    vector = F.col("embedding")
    vectors = (read_columns(spark, tables_dir, "embeddings", "vec_id", "embedding", "label").where(topk_search.is_finite(vector))
               .select("vec_id", "label", topk_search.floored(vector, 256).alias("vector")))
    books = vector_codes.learn_codebooks(vectors)
    coded = stage(vector_codes.with_codes(vectors, books).select("vec_id", "label", "coded.*"),
                  new_run_dir(spark, "vector-codes"), "coded")
    labels = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))
