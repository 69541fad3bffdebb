import os

import pytest

from shelflake.session import build_session, table_path

# Texts made up for the tests: nulls, blanks, repeats, runs, odd characters and one long text.
ODD_TEXTS = [None, "", " ", "a", "  two  spaces \n\n and\tlines  ", "same text here to repeat", "same text here to repeat",
             "x" * 3000, "日本語 テキスト é e\u0301 İSTANBUL ΣΑΣ 🎉👩‍👩‍👧", "it's <|endoftext|> I'll </s> ▁ <0x41>", "\x00\x1c\x85\xa0 nul",
             "The end. " * 4000, "123 4567 ..., ---- !!"]


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4"})


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def tables(spark, tmp_path):
    """Store tables given as ``name=(rows, schema)`` and return their folder."""
    def store(**given):
        for name, (rows, schema) in given.items():
            spark.createDataFrame(rows, schema).write.parquet(table_path(str(tmp_path), name))
        return str(tmp_path)
    return store


@pytest.fixture()
def odd_documents(tables):
    return tables(documents=(list(enumerate(ODD_TEXTS)), "doc_id long, text string"))


@pytest.fixture()
def no_documents(tables):
    return tables(documents=([], "doc_id long, text string, lang string, source string, n_chars long"),
                  labels=([], "doc_id long, quality int"),
                  embeddings=([], "vec_id long, embedding array<float>, label int"), pages=([], "page_id long, url string"))
