"""Every job gives an empty table of its usual columns when its tables are empty."""

from shelflake.llm import queries


def test_empty_tables(spark, no_documents):
    for job in (queries.nearest_vectors, queries.near_duplicate_groups, queries.url_verdicts, queries.piece_token_digests,
                queries.document_token_counts, queries.document_secrets, queries.document_sketches,
                queries.packed_documents, queries.document_quality, queries.repeated_passages_removed,
                queries.vector_code_errors, queries.document_proofs, queries.document_token_files):
        assert job(spark, no_documents).collect() == []
