"""Naming the language of a text from filters that know which languages use an n-gram."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlog.llm.shingles import mix
from chainlog.llm.texts import documents, fold

#: Labelled documents learnt from for each language, chosen by a hash of their text.
SAMPLE = 400
#: An n-gram belongs to a language if this share of its documents use it ...
COMMON = 0.02
#: ... and no other language uses it this many times as often.
RATIO = 3.0
SIZES = (3, 4)
SLOTS = 1 << 18
#: Slots of the filter for each n-gram.
HASHES = 2
UNKNOWN = "und"

_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    """Lower-cased letters with one blank for whatever stands between them; empty without a letter."""
    kept = _OTHER.sub(" ", (text or "").lower())
    return f" {kept.strip()} " if any(map(str.isalpha, kept)) else ""


def grams(kept: str) -> np.ndarray:
    """Hashes of all n-grams of :func:`letters`, repeats included."""
    points = np.frombuffer(kept.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    parts = []
    for size in SIZES:
        run = np.full(max(0, len(points) - size + 1), size, np.uint64)
        for at in range(size):
            run = (run << np.uint64(15)) ^ (run >> np.uint64(40)) ^ points[at : at + len(run)]
        parts.append(run)
    return mix(np.concatenate(parts))


@dataclass
class Filters:
    """Bit-sliced Bloom filters: each slot holds one bit for each language, 64 languages to a word."""

    languages: list[str]
    slots: np.ndarray  # (words, SLOTS) uint64
    false: np.ndarray  # chance that a language's filter holds an n-gram it never saw

    @classmethod
    def build(cls, languages: list[str], owned: list[np.ndarray]) -> Filters:
        slots = np.zeros(((len(languages) + 63) // 64, SLOTS), np.uint64)
        false = np.zeros(len(languages))
        for i, hashes in enumerate(owned):
            for at in _slots(hashes):
                slots[i // 64, at] |= np.uint64(1 << i % 64)
            false[i] = ((slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** HASHES
        return cls(languages, slots, false)

    def rates(self, text: str | None) -> np.ndarray | None:
        """The share of the text's n-grams that each language uses, corrected for false positives."""
        kept = letters(text)
        if not kept or not self.languages:
            return None
        hashes = grams(kept)
        first, *more = _slots(hashes)
        found = np.zeros(len(self.languages))
        for word, column in enumerate(self.slots):
            users = column[first]
            for at in more:
                users &= column[at]
            for i in range(word * 64, min(len(found), word * 64 + 64)):
                found[i] = np.count_nonzero(users & np.uint64(1 << i % 64))
        return np.clip((found / len(hashes) - self.false) / (1 - self.false), 0, 1)


def _slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(24 * i)) % np.uint64(SLOTS)).astype(np.int64) for i in range(HASHES)]


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Filters:
    """Filters from labelled documents; rows without text or language are left out.

    At most ``SAMPLE`` documents of each language are read, so the n-grams that
    reach the driver are bounded by the number of languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # The sample is chosen by hashes alone; texts move only once chosen, and copies count once.
    rows = rows.withColumn("hash", F.xxhash64("text"))
    pick = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    picked = rows.select("lang", "hash").distinct().withColumn("pick", pick).where(F.col("pick") <= SAMPLE)
    last = {r.lang: r.last for r in picked.groupBy("lang").agg(F.max("hash").alias("last")).collect()}
    if not last:
        return Filters([], np.zeros((0, SLOTS), np.uint64), np.zeros(0))
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in last.items() for x in pair]), F.col("lang"))
    sample = rows.where(F.col("hash") <= limit).groupBy("lang", "hash").agg(F.first("text").alias("text")).select("text", "lang")

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                kept = letters(text)
                # Hash 0 stands for the document itself.
                seen = np.concatenate((np.zeros(1, np.int64), np.unique(grams(kept)).view(np.int64))) if kept else np.empty(0, np.int64)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": pa.array(seen)})

    counts = sample.mapInArrow(used, "lang string, gram long").groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r.lang: r.n for r in counts.where(F.col("gram") == 0).collect()}
    languages = sorted(sizes)
    if not languages:
        return Filters([], np.zeros((0, SLOTS), np.uint64), np.zeros(0))
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    shares = counts.where(F.col("gram") != 0).withColumn("share", F.col("n") / size).where(F.col("share") >= COMMON)
    most = F.max("share").over(Window.partitionBy("gram"))
    own = shares.withColumn("most", most).where(F.col("share") * RATIO > F.col("most")).select("lang", "gram").toPandas()
    return Filters.build(languages, [own.gram[own.lang == x].to_numpy(np.int64).view(np.uint64) for x in languages])


def identify(docs: DataFrame, filters: Filters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language that uses most of the text's n-grams, and what share it uses.

    A NULL text, or one without a letter, is ``und`` with score 0.  Ties go to
    the language that comes first by name.  Columns named like the added ones
    are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def named(texts):
        import pandas as pd

        rates = [shared.value.rates(t) for t in texts]
        best = [(UNKNOWN, 0.0) if r is None else (shared.value.languages[r.argmax()], float(r.max())) for r in rates]
        return pd.DataFrame(best, columns=["lang_pred", "score"])

    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    both = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), named(F.col(text)).alias("named"))
    return both.select(*[F.col("row").getField(c).alias(c) for c in columns], "named.lang_pred", "named.score")


def identified_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the predicted language and its score; a quarter of the documents is never learnt from."""
    docs = documents(spark, base).withColumn("held_out", fold("doc_id", 4) == 2)
    filters = learn(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), filters).select("doc_id", "held_out", "lang_pred", "score")
