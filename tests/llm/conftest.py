"""Small made-up document tables for the corpus operators."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, document string, node string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text[, lang[, source]]) rows, with extra columns named like
    ones that operators use inside."""

    def build(*rows):
        full = [(*r, *[None] * (4 - len(r)), "own size", "own document", None) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture()
def prose():
    """Invented words, the same in every run."""
    rng = random.Random(5)
    words = ["".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(3000)]
    return lambda n: [rng.choice(words) for _ in range(n)]
