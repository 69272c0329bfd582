"""Small rows that the tests of the training-data operators share."""

from __future__ import annotations

import random

import pytest

#: Columns beside the ones an operator needs, with names it might use itself.
ODD_SCHEMA = ("doc_id long, text string, row string, words string, doc string, "
              "spans string, size long, bucket string, kept string, n_chars long")


def prose(seed: int, words: int) -> str:
    """Invented words, the same for the same seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklmnoprstuvw") for _ in range(
        pick.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank and very long texts, repeated rows and ids, no ids."""
    texts = [(1, None), (2, ""), (3, " \t\n"), (4, prose(4, 60_000)), (5, "one"),
             (6, prose(6, 80)), (6, prose(6, 80)), (7, prose(6, 80)), (7, "other words here"),
             (None, prose(8, 80)), (None, None), (9, "ünï¢ødé 漢字 😀 " * 12), (10, "a" * 5000)]
    return spark.createDataFrame(
        [(i, t, "r", "w", "d", "s", 1, "b", "k", None) for i, t in texts], ODD_SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
