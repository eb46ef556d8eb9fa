import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    """The folder of public tokenizer files."""
    return os.environ["TOKENIZER_DIR"]


# Odd texts that every operator must handle; all are made up for the tests.
ODD_TEXTS = [None, "", "   \n\t ", "Word", "one two three four", "the same text here twice " * 3,
             "the same text here twice " * 3, "x" * 30_000, "a b " * 20_000, "日本語 🙂 é é Σ ß\x00", "1.2.3.4 " * 40]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with nulls in any column, a repeated row and clashing extra columns."""
    rows = [(i, text, "en" if i % 2 else None, None if i == 3 else "src", "extra") for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "a row without an id", "en", "src", None)]
    return spark.createDataFrame(
        [(*row, 1) for row in rows],
        "doc_id long, text string, lang string, source string, id string, size int")
