import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows: nulls, empty and blank texts, repeated rows and ids, a very long text, and
    columns named like those that operators add."""
    shared = "this line stands in many documents"
    rows = [(1, f"{shared}\nfirst"), (2, f"  {shared.upper()}\t\nsecond"), (3, f"{shared}\n{shared}\nthird\n"),
            (4, None), (5, ""), (6, " \n\t "), (7, "one"), (7, "one"), (7, "another text under the same id"),
            (None, f"{shared}\nno id"), (None, None), (8, "word " * 40_000 + "end"), (9, "x" * 30_000),
            (10, "naïve Σίσυφος ΟΔΟΣ İ <|endoftext|> 日本語 1234 it's"), (11, "a b c d"), (12, "A  b\nC d")]
    return spark.createDataFrame([(i, t, "EN-us" if n % 2 else None, "s", -1, True, "old") for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_tokens long, kept boolean, shard string").repartition(3)
