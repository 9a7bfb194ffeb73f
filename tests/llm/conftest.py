from __future__ import annotations

import pytest

TEXT = "one two three four five six seven eight nine ten"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: NULLs, blanks, copies, a very long text, and columns named like ones the operators use."""
    rows = [
        (1, TEXT, "en", "a"), (2, TEXT.upper(), None, "a"), (3, None, "en", None), (4, "", "en", "b"), (5, " \t\n ", None, "b"),
        (6, "12345 --- !!", "en", "b"), (7, "word " * 60_000, "en", "a"), (8, TEXT, "en", "c"), (8, TEXT, "en", "c"), (None, "no id at all here", "en", "c"),
    ]
    schema = "doc_id long, text string, lang string, source string"
    extra = "1 as _doc, 2 as _lines, 3 as size, 4 as hash, 5 as score, 6 as n, 7 as id, 8 as family, 9 as `a.b`"
    return spark.createDataFrame(rows, schema).selectExpr("*", *extra.split(", ")).repartition(3)
