"""Cutting texts into prefix, middle and suffix, so that a model learns to fill gaps."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.texts import documents

#: Bytes of text whose units and code points one node of the tree counts.
BLOCK = 1024
SEED = 42
#: Per cent of texts that are rearranged, and of those, per cent that start with the suffix.
RATE = 50
SUFFIX_FIRST = 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Units:
    """Finds where units of a UTF-8 text end, without a list of all of them.

    A unit is a word with the white space before it; white space at the end of
    the text is a unit of its own.  The text is cut into fixed blocks, and a
    Fenwick tree over them sums how many units end and how many code points
    start in each.
    """

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        blank = (data == 32) | ((data >= 9) & (data <= 13))
        last = np.ones(len(data), bool)
        last[:-1] = ~blank[:-1] & blank[1:]
        self.marks = np.stack([last, (data & 0xC0) != 0x80], 1)
        firsts = np.arange(0, len(data), BLOCK)
        counts = np.add.reduceat(self.marks, firsts, dtype=np.int64) if len(data) else np.zeros((0, 2), np.int64)
        sums = np.concatenate([np.zeros((1, 2), np.int64), counts.cumsum(0)])
        node = np.arange(len(sums))
        # Each node holds the blocks since the one that lacks its lowest set bit.
        self.tree = sums - sums[node & (node - 1)]
        self.count = int(sums[-1, 0])

    def end_of(self, units: int) -> int:
        """The code points before the end of the first ``units`` units."""
        if not units:
            return 0
        at = chars = 0
        for step in (1 << k for k in reversed(range(len(self.tree).bit_length()))):
            if at + step < len(self.tree) and self.tree[at + step, 0] < units:
                at += step
                units -= int(self.tree[at, 0])
                chars += int(self.tree[at, 1])
        block = self.marks[at * BLOCK : (at + 1) * BLOCK]
        return chars + int(block[: np.flatnonzero(block[:, 0])[units - 1] + 1, 1].sum())


def _cuts(texts, one, other):
    """The units of each text and the code points before the two cuts that the draws choose among them."""
    import pandas as pd

    rows = []
    for text, *draws in zip(texts, one, other):
        units = Units(text)
        rows.append((units.count, *(units.end_of(k) for k in sorted(draw % (units.count + 1) for draw in draws))))
    return pd.DataFrame(rows, columns=["n", "first", "last"])


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """``key, n, form, prefix_chars, middle_chars, output`` for every document.

    ``n`` counts the text's units: words with the white space before them, and
    white space at the end.  Two cuts between units, each place equally likely,
    part the text into prefix, middle and suffix.  ``output`` holds the parts
    behind marks in the order ``form`` names: ``psm`` (prefix, suffix, middle)
    or ``spm`` (suffix, prefix, middle); ``plain`` is the text as it is.

    ``rate`` per cent of the texts are rearranged, ``suffix_first`` per cent of
    these as ``spm``.  All draws come from a hash of ``seed`` and the id, so
    reruns agree and rows that repeat an id are cut alike.  A NULL text counts
    as empty; an empty text, or one that holds a mark itself, stays plain, and
    the lengths of its parts are NULL.  Documents without an id share their
    draws.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.coalesce(F.col(text), F.lit(""))
    cuts = F.pandas_udf(_cuts, "n long, first int, last int")
    rows = docs.select(F.col(key).alias("key"), body.alias("text"), F.array(*draws[2:]).alias("draw"), cuts(body.cast("binary"), *draws[:2]).alias("cut"))

    marked = reduce(Column.__or__, [F.contains("text", F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE)])
    plain = (F.col("text") == "") | marked | (F.get("draw", F.lit(0)) % 100 >= rate)
    form = F.when(plain, "plain").when(F.get("draw", F.lit(1)) % 100 < suffix_first, "spm").otherwise("psm")
    size = F.col("cut.last") - F.col("cut.first")
    prefix = F.concat(F.lit(PREFIX), F.left("text", F.col("cut.first")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", F.col("cut.first") + 1, size))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", F.col("cut.last") + 1, F.length("text")))
    output = F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        F.col("key").alias(key),
        "cut.n",
        "form",
        F.when(cut, F.col("cut.first").cast("long")).alias("prefix_chars"),
        F.when(cut, size.cast("long")).alias("middle_chars"),
        output.otherwise(F.concat(suffix, prefix, middle)).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == "plain", output).when(form == "psm", F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def cut_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its units, how it was cut, and digests of the output and of the text restored from it."""
    cut = fill_in_middle(documents(spark, base))
    text = restored(F.col("output"), F.col("form"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))
