"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.texts import documents, word_count
from chainlog.sources.store import work_dir

#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: No source is repeated more often than this.
MAX_EPOCHS = 2.0
#: Weights dealt to the sources in order, over and over.
WEIGHTS = (3.0, 1.0, 2.0)
SEED = 17
#: Slices of a source in seeded order; a slice is taken whole or not at all.
SLICES = 4096


def target_sizes(sources: DataFrame, total: float, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: each source's part of ``total`` by ``weight``, at most ``max_epochs`` times its ``source_size``.

    Water-filling: the words that remain are shared by weight among the open
    sources; those that would exceed their cap are closed at it, and the
    excess is shared anew, until no open source exceeds its cap.  Each round
    is one aggregation.  If every source is closed, the mix is smaller than
    ``total``.  A source with a NULL, zero or negative weight gets nothing.
    """
    cap = F.col("source_size") * max_epochs
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0))
    level, closed = -1.0, 0
    while True:
        # A source is closed once its cap is at most level * weight; levels only rise.
        is_closed = (weight > 0) & (cap <= weight * level)
        row = sources.agg(
            F.sum(F.when(is_closed, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(is_closed, 0.0).otherwise(weight)).alias("open"),
            F.count(F.when(is_closed, 1)).alias("closed"),
        ).first()
        if not row.open or (level >= 0 and row.closed == closed):
            break
        closed, level = row.closed, max(level, (total - row.held) / row.open)
    return sources.withColumn("target", F.least(cap, weight * F.lit(max(level, 0.0))))


def mix(
    docs: DataFrame, weights: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
    key: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` (of the source) and ``copies``, the times the mix holds each.

    ``weights`` has one ``(source, weight)`` row for each source, NULL being a
    source of its own.  Targets share ``share`` times all words, see
    :func:`target_sizes`.  A source that must be repeated 1.4 times gives every
    document once, and a seeded 0.4 of its words once more: the documents are
    put in an order by a hash of seed, id and text and dealt to ``SLICES`` slices of that
    order, taken while they bring the sum nearer to the target.  Counting shuffles
    only sums by source and slice, and slices spread a source that holds most
    rows over many keys.  Reruns choose the same documents.  The words taken
    miss the target by half a slice at most, that is by half a document in
    small sources.  A NULL text has no words; its row stays, with ``size`` 0.
    """
    spark = docs.sparkSession
    work_dir(spark)
    added = ("size", "source_size", "target", "copies")
    columns = [c for c in docs.columns if c not in added]
    # The given columns travel as one, so that their names clash with none here.
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
        F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), F.lit(SLICES)).cast("long").alias("_slice"),
    )
    slices = sized.groupBy("source", "_slice").agg(F.sum("size").alias("words")).checkpoint()
    totals = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = totals.join(weights.select(F.col("source").alias("_s"), "weight"), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    weighted = weighted.checkpoint()
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    plan = _copies(slices, target_sizes(weighted, share * total, max_epochs))
    # Slices spread a source over many join keys.
    taken = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_part")), "left")
    return taken.select(*[F.col("_row").getField(c).alias(c) for c in columns], *added)


def _copies(slices: DataFrame, targets: DataFrame) -> DataFrame:
    """``_source``, ``_part`` (a slice), ``source_size``, ``target`` and ``copies`` for every slice.

    The sizes of a source's slices fit one row, whatever the source's size.
    """
    rows = slices.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("_slice", "words"))).alias("sizes"))
    named = targets.select(F.col("source").alias("_source"), "source_size", "target")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    both = rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("whole", whole)
    both = both.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    def take(acc, x):
        # A slice is taken if that brings the sum nearer to what is left to take.
        fits = acc["sum"] + x["words"] / 2 <= F.col("rest")
        more = F.struct((acc["sum"] + x["words"]).alias("sum"), F.concat(acc["taken"], F.array(x["_slice"])).alias("taken"))
        return F.when(fits & (x["words"] > 0), more).otherwise(acc)

    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<long>").alias("taken"))
    chosen = both.withColumn("again", F.aggregate("sizes", start, take)["taken"])
    parts = chosen.select("_source", "source_size", "target", "whole", "again", F.explode("sizes._slice").alias("_part"))
    copies = F.col("whole") + F.array_contains("again", F.col("_part")).cast("int")
    return parts.select("_source", "_part", "source_size", "target", copies.cast("int").alias("copies"))


def dealt_weights(docs: DataFrame, source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, weight)``: the weights dealt in turn to the sources in code point order, NULL last.

    Positions come from a range-partitioned sort: rows before a partition plus
    the place in it, so no task holds all sources.
    """
    work_dir(docs.sparkSession)
    names = docs.select(F.col(source).alias("source")).distinct()
    order = F.col("source").asc_nulls_last()
    placed = names.repartitionByRange(order).sortWithinPartitions(order).select("source", F.monotonically_increasing_id().alias("at")).checkpoint()
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    before = {r.part: r.n for r in placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, sum_before = [], 0
    for p in sorted(before):
        offsets += [F.lit(p), F.lit(sum_before)]
        sum_before += before[p]
    position = F.element_at(F.create_map(*offsets), part) + place if offsets else place
    dealt = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    return placed.select("source", dealt.alias("weight"))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    docs = documents(spark, base).select("doc_id", "text", "source")
    mixed = mix(docs, dealt_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
