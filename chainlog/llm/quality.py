"""Scoring how well written a text is, from statistics of its characters and words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.tables import rows_of, summed
from chainlog.llm.texts import documents, fold
from chainlog.sources.store import work_dir

#: Random features that stand for the Gaussian kernel, and the kernel's width in standard deviations.
FEATURES = 256
WIDTH = 4.0
RIDGE = 1e-3
SEED = 29
#: Stretches judged one by one, in bytes and in words, so that a bad part of a long text shows.
STRETCH_BYTES = 400
STRETCH_WORDS = 60
#: Score at which a text counts as good.
GOOD = 0.3

_CLASSES = np.full(256, 5, np.uint8)  # other signs
_CLASSES[[ord(c) for c in " \t\r\v\f"]] = 0
_CLASSES[ord("a") : ord("z") + 1] = 1
_CLASSES[128:] = 1  # letters outside ASCII
_CLASSES[ord("A") : ord("Z") + 1] = 2
_CLASSES[ord("0") : ord("9") + 1] = 3
_CLASSES[[ord(c) for c in ".,;:?'\"()-"]] = 4
_CLASSES[ord("\n")] = 6


def statistics(text: str | None) -> np.ndarray:
    """Shares of character classes, word lengths and repetition, over the text and in its worst stretch."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(15)
    kinds = _CLASSES[np.frombuffer(data, np.uint8)]
    shares = np.bincount(kinds, minlength=7) / len(kinds)
    parts = max(1, len(kinds) // STRETCH_BYTES)
    rows = kinds[: len(kinds) // parts * parts].reshape(parts, -1)
    # The last stretch ends with the text and may overlap the one before: shares of distinct words compare only at equal length.
    last = max(0, len(words) - STRETCH_WORDS)
    distinct = [len(set(part)) / len(part) for part in (words[i : i + STRETCH_WORDS] for i in (*range(0, last, STRETCH_WORDS), last))]
    lines = data.split(b"\n")
    return np.array(
        [
            *shares, (rows == 2).mean(1).max(), (rows == 5).mean(1).max(), (rows == 3).mean(1).max(),
            min(distinct), sum(distinct) / len(distinct), np.log1p(len(words)), np.log(len(data) / len(words)), len(set(lines)) / len(lines),
        ]
    )


@dataclass
class Model:
    """Standardised statistics, mapped to random cosines, weighted, and calibrated by a rising step curve."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, stats: np.ndarray) -> np.ndarray:
        draw = np.random.default_rng(SEED)
        turns = draw.normal(0, 1 / WIDTH, (stats.shape[1], FEATURES))
        waves = np.cos((stats - self.mean) / self.scale @ turns + draw.uniform(0, 2 * np.pi, FEATURES))
        return np.hstack((waves * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))))

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -1, 2)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.curve), 0, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def measured(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, stats)`` for every document; an empty or NULL text has zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [statistics(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float64()))], names=["key", "stats"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, stats array<double>").withColumnRenamed("key", key)


def fit(rows: DataFrame) -> Model:
    """A model from ``stats``, ``label`` (0 or 1) and ``calibrate``, which rows set the curve instead of the weights.

    Tasks sum their own normal equations, a table of fixed size, and only the
    total reaches the driver.  The curve is fitted to counts of labels in
    narrow bins of the raw score.  Without labelled rows every score is 0.5.
    """
    width = len(statistics(None))
    moments = rows.select([F.expr(f"{f}(stats[{i}])") for f in ("avg", "stddev_pop") for i in range(width)]).first()
    if moments[0] is None:
        return Model(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    mean, spread = np.array(moments[:width]), np.array(moments[width:])
    model = Model(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1))
    size = FEATURES + 1

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            if batch.num_rows:
                x = model.features(_matrix(batch.column(0)))
                total += x.T @ np.column_stack((x, batch.column(1).to_numpy()))
        blocks, data = rows_of(total.ravel())
        yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int32()), "data": pa.array(data, pa.binary())})

    parts = rows.where(~F.col("calibrate")).select("stats", F.col("label").cast("double")).mapInArrow(equations, "block int, data binary")
    total = summed(parts, size * (size + 1), np.float64).reshape(size, size + 1)
    count = max(1.0, total[-1, -2])
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * count * np.eye(size), total[:, -1])

    @F.pandas_udf("double")
    def raw(stats):
        import pandas as pd

        return pd.Series(model.raw(np.stack(stats.to_list())) if len(stats) else [], dtype="float64")

    scored = rows.where("calibrate").select(raw("stats").alias("raw"), F.col("label").cast("double").alias("label"))
    bins = scored.groupBy(F.floor(F.col("raw") * 200)).agg(F.avg("raw").alias("raw"), F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n"))
    bins = bins.checkpoint()
    if bins.first() is not None:
        curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(bins)
        model.curve = curve.boundaries.toArray(), curve.predictions.toArray()
    return model


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` for every document, learnt from ``labels`` (``key, label``).

    Scores use nothing but the text.  A fifth of the labelled documents sets the calibration curve.
    """
    work_dir(docs.sparkSession)
    stats = measured(docs, key, text).checkpoint()
    known = stats.join(labels.where("label is not null"), key).withColumn("calibrate", F.pmod(F.xxhash64(key), F.lit(5)) == 0)
    model = docs.sparkSession.sparkContext.broadcast(fit(known.select("stats", "label", "calibrate").checkpoint()))

    @F.pandas_udf("double")
    def score(rows):
        import pandas as pd

        return pd.Series(model.value.score(np.stack(rows.to_list())) if len(rows) else [], dtype="float64")

    return stats.select(key, score("stats").alias("score"))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its quality score and verdict; a fifth of the documents is never learnt from."""
    held_out = fold("doc_id", 5) == 0
    labels = spark.read.parquet(f"{base}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(documents(spark, base), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
