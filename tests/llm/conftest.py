from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Texts made up for the tests, with the odd cases that tables hold.
ODD_TEXTS = [None, "", " ", "\n\n", "one", "Two words.", "tab\tand  runs \n of   space ", "é́ ß ΑΣ 日本 １２", "<|endoftext|> x",
             "  <|endoftext|>", "same text here again", "same text here again", "a" * 5000, "word " * 3000]


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Every odd text, a repeated row, a repeated id and a row without an id, with null columns."""
    rows = [(i, t, None if i % 3 else "en", "s", None) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (5, "another text under the same id", "de", None, 1), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="session", autouse=True)
def checkpoints(spark):
    from tablewright.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
