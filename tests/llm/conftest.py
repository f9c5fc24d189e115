"""Small tables that the tests build."""

from __future__ import annotations

import pytest

LONG = "Every word of this rather long sentence number %d stands here so that texts have enough shingles to compare. "


@pytest.fixture()
def odd_docs(spark):
    """Nulls, empty and blank texts, repeated rows, a word without end, and a column that clashes."""
    rows = [
        (1, "", "en"),
        (2, None, "en"),
        (3, " \n\t ", None),
        (4, "one", "en"),
        (4, "one", "en"),
        (5, "x" * 50_000, "de"),
        (6, "".join(LONG % i for i in range(200)), "en"),
        (7, "a b   c　d <turn> \\ 日本 😀", "en"),
    ]
    return spark.createDataFrame([(*row, -1, -1) for row in rows], "doc_id long, text string, lang string, n_words int, length int")


@pytest.fixture()
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")
