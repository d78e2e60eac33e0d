"""Small document tables for the corpus operators' tests."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0, source="a"):
    """Rows from texts, or from (doc_id, text) pairs."""
    rows = [t if isinstance(t, tuple) else (first + i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in rows], DOCUMENTS)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, a long text, repeated rows and a repeated id. Made up for tests."""
    rows = [(1, "one two three four five\nsix", "en", "a", 27), (1, "one two three four five\nsix", "en", "a", 27),
            (1, "another text under the same id", "en", "b", 30), (2, None, None, None, None),
            (None, "a text without any id at all", "en", "a", 28), (3, "", "en", None, 0), (4, " \n\t \n", "en", "a", 5),
            (5, "word " * 30_000, "en", "b", 150_000), (6, "日本語 ÉÀ 😀 x\u0000y", "ja", "b", 12)]
    return spark.createDataFrame(rows, DOCUMENTS)
