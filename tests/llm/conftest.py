"""Made-up documents with the oddities that real tables have."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, score string, rows int"


def made_text(seed: int, words: int, vocabulary: int = 400) -> str:
    """Random words made up for the tests, the same ones for the same seed."""
    rng = random.Random(seed)
    return " ".join(f"{'bcdfg'[n % 5]}{'aeiou'[n // 5 % 5]}{n}" for n in (int(vocabulary * rng.random() ** 2) for _ in range(words)))


@pytest.fixture(scope="session")
def odd_rows():
    """Pairs of id and text: nulls, blanks, no letters, several scripts, copies, a very long text, a repeated row."""
    long = made_text(1, 30_000)
    return [
        (1, long), (2, long), (3, long + " and more"), (4, None), (5, ""), (6, " \n\t "), (7, "word"), (8, "word"),
        (9, "12 34 -- 5"), (10, "Größe ÄÖÜ 日本語   naïve 🙂 é"), (11, "A b\x00c <unk> < a"), (12, "x" * 5000),
        (13, made_text(2, 60)), (14, made_text(2, 60).upper()), (14, made_text(2, 60).upper()),
    ]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows as a table whose other columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, "kept?", 1) for i, t in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
