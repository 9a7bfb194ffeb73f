"""Dropping lines that many documents repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.texts import BLANKS, ascii_lower, documents
from chainlog.sources.store import work_dir

#: Keys shorter than this many characters are never dropped: headings, list marks, closing words.
MIN_CHARS = 10
#: Documents that must hold a key before it counts as repeated.
MIN_DOCS = 2
#: A key with more than this part of all repeated lines is joined where its lines are; there are fewer such keys than this.
HOT = 10_000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dedup_lines(
    docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """The documents with ``text`` rewritten, ``n_lines`` before and ``n_dropped``.

    A line's key is the line without white space at both ends, A-Z
    lower-cased.  A key of ``min_chars`` characters or more that at least
    ``min_docs`` documents hold loses all its lines except in the document
    with the smallest id that holds it; the other lines keep their order.

    Only hashes of the keys are shuffled and counted, each document's distinct
    keys once, and the counts combine before the shuffle.  The texts move once,
    to meet the positions they lose.  The few keys that a large part of all
    lines have, at most ``HOT`` of them, go to where the lines are, so that no
    task receives all lines of one.

    A NULL or empty text is one empty line and comes back empty.  Rows that
    repeat an id count as one document and each keep what that document keeps;
    rows without an id lose nothing.  Columns named ``n_lines`` and
    ``n_dropped`` are replaced, others stay.
    """
    work_dir(docs.sparkSession)
    split = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    row = [F.col(key).alias("_doc"), F.xxhash64(text).alias("_text")]
    lines = docs.select(*row, F.posexplode(split).alias("at", "line"))
    lines = lines.select("_doc", "_text", "at", ascii_lower(F.btrim("line", F.lit(BLANKS))).alias("line"))
    # The line hashes are read twice and are a small part of the texts.
    keyed = (
        lines.where((F.length("line") >= min_chars) & F.col("_doc").isNotNull())
        .select("_doc", "_text", "at", F.unhex(F.md5("line")).alias("hash"))
        .checkpoint()
    )
    holders = keyed.select("hash", "_doc").distinct() if min_docs > 2 else keyed
    counts = holders.groupBy("hash").agg(F.min("_doc").alias("keeper"), F.max("_doc").alias("last"), F.count(F.lit(1)).alias("n"))
    repeated = counts.where((F.col("keeper") < F.col("last")) & (F.col("n") >= min_docs)).select("hash", "keeper", "n").checkpoint()
    hot = F.broadcast(repeated.where(HOT * F.col("n") > repeated.agg(F.sum("n")).scalar()).select("hash", "keeper"))
    lost = (
        keyed.join(hot, "hash")
        .unionByName(keyed.join(hot, "hash", "left_anti").join(repeated.select("hash", "keeper"), "hash"))
        .where(F.col("_doc") > F.col("keeper"))
        .groupBy("_doc", "_text")
        .agg(F.array_sort(F.collect_set("at")).alias("_lost"))
    )
    # The split text is a column of its own before the join, so that it is split once for each row.
    # The other columns travel as one, so that their names clash with none here.
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != text]).alias("_row")
    kept = docs.select(others, *row, split.alias("_lines")).join(lost, ["_doc", "_text"], "left")
    kept = kept.withColumn("_lost", F.coalesce("_lost", F.array().cast("array<int>")))
    rest = F.array_join(_without("_lines", "_lost"), "\n").alias(text)
    return kept.select(
        *[rest if c == text else F.col("_row").getField(c).alias(c) for c in columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.size("_lost").cast("long").alias("n_dropped"),
    )


def _without(lines: str, lost: str) -> Column:
    """The lines between the ascending positions in ``lost``, taken as slices: one pass however long the text."""
    bounds = F.concat(F.array(F.lit(-1)), F.col(lost), F.array(F.size(lines)))

    def gap(i: Column) -> Column:
        before, after = F.get(bounds, i), F.get(bounds, i + 1)
        return F.slice(lines, before + 2, after - before - 1)

    gaps = F.transform(F.sequence(F.lit(0), F.size(lost)), gap)
    return F.when(F.size(lost) == 0, F.col(lines)).otherwise(F.flatten(gaps))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its lines before dropping, the lines dropped, and a digest of the kept text."""
    kept = dedup_lines(documents(spark, base).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
