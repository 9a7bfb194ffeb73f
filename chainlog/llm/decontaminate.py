"""Finding test items of a benchmark inside training texts."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.shingles import SIZE, run_hashes
from chainlog.llm.texts import documents, word_count

#: BM25 saturation and length normalisation.
K1, B = 1.2, 0.75
#: Part of an item's score against itself from which a passage is looked at closely.
NEAR = 0.6
#: Part of the question's 5-word shingles that a passage must hold.
OVERLAP = 0.75
#: Part of the answer's word pairs that it must hold too; answers are short, and one changed word breaks two pairs.
ANSWER_OVERLAP = 0.5
ANSWER_SIZE = 2
#: Items whose postings share a bound.
BLOCK = 16
#: Words of test items in one index; a larger benchmark is searched index by index.
INDEX_WORDS = 1_000_000


def question_and_answer(text: str) -> tuple[str, str]:
    """Cut an item before its last line or, if it is one line, its last sentence; a single sentence is all question."""
    text = text.strip()
    cuts = [m.end() for m in re.finditer(r"\n+", text)] or [m.end() for m in re.finditer(r"[.?!]\s+", text)]
    return (text[: cuts[-1]], text[cuts[-1] :]) if cuts else (text, "")


def bare(text: str) -> str:
    """A text's letters and digits, with a space for anything between: marks stuck to a copied passage hide no word of it."""
    return re.sub(r"\W+", " ", text).strip()


class Index:
    """An inverted index of test items with BM25 impacts, as parts of each item's score against itself."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [i for i, _ in items]
        words = [run_hashes(text, 1) for _, text in items]
        self.length = max((len(w) for w in words), default=0)
        counts = [Counter(w.tolist()) for w in words]
        holders = Counter(t for c in counts for t in c)
        self.terms = np.array(sorted(holders), np.uint64)
        place = {t: i for i, t in enumerate(self.terms.tolist())}
        mean = sum(map(len, words)) / max(1, len(words))
        rows = []
        for item, count in enumerate(counts):
            impact = {
                t: np.log(1 + (len(items) - holders[t] + 0.5) / (holders[t] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * len(words[item]) / mean))
                for t, n in count.items()
            }
            whole = sum(impact.values())
            rows += [(place[t], item, x / whole) for t, x in impact.items()]
        rows.sort()
        self.term, self.item = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        self.impact = np.array([r[2] for r in rows])
        self.start = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        # Block maxima: the highest impact of a term within each block of items.
        key = self.term * (len(items) // BLOCK + 1) + self.item // BLOCK
        _, first = np.unique(key, return_index=True)
        self.block = self.item[first] // BLOCK
        self.bound = np.maximum.reduceat(self.impact, first) if len(first) else self.impact
        self.block_start = np.searchsorted(self.term[first], np.arange(len(self.terms) + 1))
        self.highest = np.maximum.reduceat(self.impact, self.start[:-1]) if len(self.terms) else self.impact
        # Terms that many items share: what they can add to any item is known beforehand.
        common = np.diff(self.start) > max(1, len(items) // 20)
        shared = np.bincount(self.item, self.impact * common[self.term], minlength=max(1, len(items)))
        self.essential, self.slack = np.where(common, 0.0, self.highest), shared.max()
        self.parts = [
            [(np.unique(run_hashes(part, size)), min(size, len(part.split()))) for part, size in zip(map(bare, question_and_answer(text)), (SIZE, ANSWER_SIZE))]
            for _, text in items
        ]

    @staticmethod
    def _ranges(start: np.ndarray, terms: np.ndarray) -> np.ndarray:
        count = start[terms + 1] - start[terms]
        return np.repeat(start[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())

    def above(self, terms: np.ndarray) -> Iterator[tuple[int, float]]:
        """Items that a passage with these distinct terms scores ``NEAR`` or more against."""
        at = self._ranges(self.block_start, terms)
        blocks = np.bincount(self.block[at], self.bound[at]) >= NEAR
        if blocks.any():
            at = self._ranges(self.start, terms)
            at = at[blocks[self.item[at] // BLOCK]]
            scores = np.bincount(self.item[at], self.impact[at])
            for item in np.flatnonzero(scores >= NEAR):
                yield int(item), float(scores[item])

    def leaks(self, text: str | None) -> dict[int, tuple[float, float, float]]:
        """``item: (score, question overlap, answer overlap)`` of the items that a text holds.

        Passages are twice as long as the longest item and overlap by half, so
        every item that stands in a text lies whole in one of them.
        """
        words = run_hashes(text, 1)
        at = np.searchsorted(self.terms, words)
        at[at == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[at] == words) if len(self.terms) else np.empty(0, np.int64)
        if not len(known):
            return {}
        terms = at[known]
        starts = np.arange(0, max(1, len(words) - self.length), self.length)
        low, high = np.searchsorted(known, starts), np.searchsorted(known, starts + 2 * self.length)
        sums = np.append(0, np.cumsum(self.essential[terms]))
        found: dict[int, tuple[float, float, float]] = {}
        for p in np.flatnonzero(sums[high] - sums[low] >= NEAR - self.slack - 1e-9):
            for item, score in self.above(np.unique(terms[low[p] : high[p]])):
                passage = text.encode("utf-8", "replace").split()[starts[p] : starts[p] + 2 * self.length]
                overlap = self._overlap(item, b" ".join(passage).decode("utf-8", "replace"))
                if overlap and score > found.get(item, (0,))[0]:
                    found[item] = (score, *overlap)
        return found

    def _overlap(self, item: int, passage: str) -> tuple[float, float] | None:
        words = bare(passage)
        question, answer = (float(np.isin(part, run_hashes(words, size)).mean()) if size else 1.0 for part, size in self.parts[item])
        return (question, answer) if question >= OVERLAP and answer >= ANSWER_OVERLAP else None


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``key, item, score, question_overlap, answer_overlap``: a row for each test item that a document holds.

    Every passage of every text is a BM25 query against an inverted index of
    the items.  Bounds let most passages go early: first on the terms that few
    items share, then block by block of the postings.  Items that score
    ``NEAR`` of their own best are then verified: the passage must hold
    ``OVERLAP`` of the question's 5-word shingles and, apart from them,
    ``ANSWER_OVERLAP`` of the answer's word pairs, so a question with another
    answer is no leak.  Punctuation does not count there.  An item of one
    sentence has no answer to look for.
    Texts without words, and items without, match nothing.  Rows that repeat an id each
    report their own leaks.

    Tasks get the index whole.  Its size is checked: a benchmark of more than
    ``INDEX_WORDS`` words is cut into several, each searched in a pass of its own.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item).alias("item"), F.col("text")).where(word_count(F.col("text")) > 0)
    parts = int((items.agg(F.sum(word_count(F.col("text")))).first()[0] or 0) // INDEX_WORDS) + 1
    kinds = [docs.schema[key].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    schema = f"doc {kinds[0]}, item {kinds[1]}, score double, question_overlap double, answer_overlap double"
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).orderBy("item", "text").collect()
        sent = spark.sparkContext.broadcast(Index([(r.item, r.text) for r in rows]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = sent.value
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    rows += [(doc, index.items[i], *x) for i, x in index.leaks(text).items()]
                yield pa.RecordBatch.from_pydict({n: [r[i] for r in rows] for i, n in enumerate(names.names)}, schema=names)

        names = pa.schema([(n, kind) for n, kind in zip(("doc", "item", "score", "question_overlap", "answer_overlap"), [*_arrow(docs, key), *_arrow(items, "item"), *[pa.float64()] * 3])])
        leaks = docs.select(key, text).mapInArrow(run, schema)
        found = leaks if found is None else found.unionByName(leaks)
    return found.withColumnsRenamed({"doc": key, "item": item})


def _arrow(df: DataFrame, column: str) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_type

    return [to_arrow_type(df.schema[column].dataType)]


def leaked_items(spark: SparkSession, base: str) -> DataFrame:
    """The benchmark items found in each document."""
    return find_leaks(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet"))
