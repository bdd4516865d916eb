"""Made-up documents with odd rows, shared by the tests of the training-data operators."""

import os

import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, a repeated row, an id with two texts, a null id, a long text, a clashing extra column."""
    story = " ".join(WORDS[i * i % 19] for i in range(400))
    rows = [(1, story, "en", 1), (2, None, "en", 2), (3, "", None, 3), (4, story, "en", 4), (4, story, "en", 4),
            (5, "uno dos tres", "es", 5), (5, "otra cosa", "es", 5), (None, "sin id", None, 6), (7, " \n\t ", "es", 7),
            (8, "1234 5678", None, 8), (9, "a" * 50_000, "en", 9), (10, story + " end", "en", 10)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
