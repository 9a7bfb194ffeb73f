"""Fill-in-the-middle cuts against a plain version, and their round trip."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from chainlog.llm import fill_middle

UNIT = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")


def plain_cut(doc, text):
    text = text or ""
    units = UNIT.findall(text)
    draws = [int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    one, two = sorted(draw % (len(units) + 1) for draw in draws[:2])
    p, m, s = "".join(units[:one]), "".join(units[one:two]), "".join(units[two:])
    if draws[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts in one to four bytes a letter, with odd white space, marks, and some far longer than a block."""
    rng = random.Random(2)
    pieces = ["word", "größer", "漢字", "🙂", "a", " ", " x"]
    rows = ["".join(rng.choice(pieces) + rng.choice([" ", "\n", "\t ", "\r\n", "", "\x0b"]) for _ in range(rng.choice([1, 5, 60, 900]))) for _ in range(200)]
    marked = ["<P>", "a <S> b", "half <M", "<P", "S>", "x<", ">"]
    return [*rows, *marked, None, "", " ", " \n ", "word " * 40_000, "x" * 100_000, " " * 5000 + "end"]


def test_cuts_equal_a_plain_version(spark, texts):
    rows = [*enumerate(texts), (5, texts[5]), (None, "no id at all here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as output", "1 as key", "2 as cut", "3 as form")
    cut = fill_middle.fill_in_middle(docs.repartition(3)).withColumn("again", fill_middle.restored(F.col("output"), F.col("form")))
    got = sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in cut.drop("again").collect()), key=str)
    assert got == sorted(((i, *plain_cut(i, t)) for i, t in rows), key=str)
    assert {r.doc_id: r.again for r in cut.collect() if r.doc_id is not None} == {i: t or "" for i, t in enumerate(texts)}
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_every_end_is_found_in_its_block(monkeypatch, texts):
    monkeypatch.setattr(fill_middle, "BLOCK", 8)
    for text in filter(None, texts[:60]):
        units = fill_middle.Units(text.encode())
        parts = UNIT.findall(text)
        assert [units.end_of(k) for k in range(len(parts) + 1)] == [len("".join(parts[:k])) for k in range(len(parts) + 1)]
