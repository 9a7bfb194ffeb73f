"""From raw documents to a training mix: five stages, each written to the shared work folder before the next reads it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm import decontaminate, jaccard_join, language_id, line_dedup, mixing
from chainlog.llm.texts import documents, word_count
from chainlog.sources.store import work_dir

#: Share of its n-grams that a text's own language must use.
MIN_SCORE = 0.2


def wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """Whole rows as one column ``row``, beside the ones an operator reads, so that no name clashes with those it adds."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents written in one of the labelled languages; texts without letters, or in no such language, go."""
    named = language_id.identify(wrapped(docs, "text"), language_id.learn(docs))
    return named.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= MIN_SCORE)).select("row.*")


def repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those with no word left go."""
    kept = line_dedup.dedup_lines(wrapped(docs, "doc_id", "text")).where((F.col("n_dropped") == 0) | (word_count(F.col("text")) > 0))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def told_apart(docs: DataFrame) -> DataFrame:
    """Wrapped rows with ``_row``, which only rows of the same id and text share: ids may be NULL or stand for several texts."""
    return wrapped(docs, "doc_id", "text").withColumn("_row", F.xxhash64("doc_id", "text"))


def near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The first document of each group of near copies, and one row of each repeated one."""
    rows = told_apart(docs)
    linked = jaccard_join.link_documents(rows, "_row").select("_row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = rows.select("_row", "doc_id").distinct().join(linked, "_row").groupBy("component_id").agg(F.min_by("_row", order).alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select("row.*")


def benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    rows = told_apart(docs)
    leaks = decontaminate.find_leaks(rows, spark.read.parquet(f"{base}/benchmark.parquet"), "_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select("row.*")


def source_mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """A row for each time the mix holds a document, numbered from 1 by a last column ``copy`` (``copy_`` if there is one)."""
    number = "copy"
    while number in docs.columns:
        number += "_"
    mixed = mixing.mix(wrapped(docs, "doc_id", "text", "source"), mixing.dealt_weights(docs)).where(F.col("copies") > 0)
    return mixed.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number))


STAGES = [
    ("language", known_language),
    ("lines", repeated_lines),
    ("near copies", near_copies),
    ("benchmark", benchmark_leaks),
    ("mix", source_mix),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base`` and return the mix."""
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = documents(spark, base)
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{at}")
        docs = spark.read.parquet(f"{folder}/{at}")
    return docs
