"""Linking documents whose word shingles overlap, by prefixes under several token orders."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlog.llm.shingles import mix, shingle_set
from chainlog.llm.texts import documents
from chainlog.operators.components import connected_components
from chainlog.sources.store import work_dir

#: Per cent of the union that two documents must share.
PERCENT = 75
#: Shingles, as a part of a set, that two linked sets share among the first ones of a seeded order.
#: More of them cost more rows and leave fewer candidates.
EXTRA = 20
FIRST = "shingle long, id long, n int, need int"
#: Texts compared in one task: a larger family is cut into blocks and every pair of blocks compared.
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 1_000_000
#: Shingles that more sets hold are counted by matrix products, so many at a time; others pair by pair.
RARE = 8
COLUMNS = 8192


def link_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``key, n_shingles, component_id, n_links`` for every document.

    Two documents link if their sets of 5-word shingles have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that
    links reach, the document's own included.  ``n_links`` is the number of other
    sets that the document's own links with; exact copies are one set.

    1. A set is known by a 64-bit hash of all its shingles, so exact copies are one
       set from here on, however many there are.
    2. Under any order of all shingles, two sets that share ``o`` of them share
       ``k`` among the first ``n - o + k`` of each.  The first order is by hash,
       which needs no counts: only these first shingles are shuffled.
    3. That shuffle counts how many sets hold each, which gives the second
       order, rare ones first.  A set needs ``k`` partners' shingles, so most
       sets, whose shingles are nearly all their own, drop out here; the others
       keep just enough rare ones to meet every partner.  Sets that meet are
       chained and chains joined into families: a shingle common to many sets
       costs a row for each, never a pair.
    4. First shingles cannot tell near copies from texts that only have common
       lines, which chain into ever larger families as a collection grows.  So
       families too large for one task are chained anew by all their shingles:
       the rare ones, which come first, part texts that do not link.
    5. Within a family, pairs must also share first shingles under three more
       orders, and all that do are verified by counting their overlap.  A task
       gives each set's number of links and one set that they reach, never pairs.

    A text with no words, or NULL, has an empty set and links with nothing.
    Rows that repeat an id are one document if their texts are alike.
    """
    work_dir(docs.sparkSession)
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    sets = docs.mapInArrow(_summaries, "doc long, n long, id long").checkpoint()
    families = connected_components(_chains(docs.mapInArrow(_shingle_rows(percent), FIRST), percent), "a", "b")
    texts = _parted(_family_texts(docs, sets, families).checkpoint(), percent)
    links = _block_links(texts, _verifier(percent)).checkpoint()
    linked = connected_components(links.where("a != b").select("a", "b"), "a", "b")
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))

    distinct = sets.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("doc").alias("first"))
    rooted = distinct.join(linked.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("component", "id"))
    roots = rooted.where(F.col("component").isNotNull()).groupBy("root").agg(F.min("first").alias("least"))
    named = rooted.join(roots, "root", "left").join(counts, "id", "left").select("id", F.coalesce("least", "first").alias("component_id"), "n_links").checkpoint()
    return sets.join(named, "id", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _prefix_length(n: int, percent: int) -> int:
    """How many first shingles of a set hold one that any linked set shares."""
    return n - (n * percent + 99) // 100 + 1


def _extra(n: int) -> int:
    return max(1, n * EXTRA // 100)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
        ids = [_set_id(s) if len(s) else None for s in sets]
        yield _record(doc=batch.column(0), n=pa.array([len(s) for s in sets], pa.int64()), id=pa.array(ids, pa.int64()))


def _record(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def _shingle_rows(percent: int, whole: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first shingles of each set by hash, or all, with its size and how many of them it shares with any linked set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            heads, owners, counts, needs = [np.empty(0, np.uint64)], [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(text)
                if not len(shingles) or (own := _set_id(shingles)) in seen:
                    continue
                seen.add(own)
                n = len(shingles)
                # The partner may be smaller, down to the least size that can still link; that many are shared in any case.
                least = (n * percent + 99) // 100
                heads.append(shingles if whole else shingles[: _prefix_length(n, percent) - 1 + _extra(n)])
                owners.append(own)
                counts.append(n)
                needs.append(least if whole else _extra(least))
            sizes = [len(h) for h in heads[1:]]
            yield _record(
                shingle=pa.array(np.concatenate(heads).view(np.int64)),
                id=pa.array(np.repeat(np.array(owners, np.int64), sizes)),
                n=pa.array(np.repeat(np.array(counts, np.int32), sizes)),
                need=pa.array(np.repeat(np.array(needs, np.int32), sizes)),
            )

    return run


def _chains(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that chain the sets which may link, from their first shingles or all."""
    holders = F.count(F.lit(1)).over(Window.partitionBy("shingle"))
    shared = rows.withColumn("holders", holders).where(F.col("holders") > 1)
    listed = F.array_sort(F.collect_list(F.struct("holders", "shingle")))
    rare = shared.groupBy("id", "n", "need").agg(listed.alias("shared")).where(F.size("shared") >= F.col("need"))
    met = rare.select("id", "n", F.explode(F.slice("shared.shingle", F.lit(1), F.size("shared") - F.col("need") + 1)).alias("shingle"))
    # By size, a gap that no two linked sets can span ends a chain.
    by_size = Window.partitionBy("shingle").orderBy("n", "id")
    pairs = met.select("id", "n", F.lag("id").over(by_size).alias("before"), F.lag("n").over(by_size).alias("less"))
    return pairs.where(100 * F.col("less") >= percent * F.col("n")).select(F.col("id").alias("a"), F.col("before").alias("b"))


def _in_blocks(members: DataFrame, families: DataFrame) -> DataFrame:
    """The sets ``id, n`` that are in a family, with the number of blocks it is cut into and their own block."""
    members = members.join(families.select(F.col("node").alias("id"), F.col("component").alias("family")), "id").checkpoint()
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sized = members.join(members.groupBy("family").agg(blocks.alias("blocks")), "family")
    return sized.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _family_texts(docs: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """A text of each set in a family, with its block."""
    one = sets.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("doc").alias("doc"), F.first("n").alias("n"))
    return docs.join(_in_blocks(one, families), "doc").select("id", "text", "n", "family", "block", "blocks")


def _parted(texts: DataFrame, percent: int) -> DataFrame:
    """The same texts with families of several blocks parted by all their shingles; texts that meet no other there are left out."""
    large = texts.where("blocks > 1")
    finer = connected_components(_chains(large.mapInArrow(_shingle_rows(percent, whole=True), FIRST), percent), "a", "b")
    parts = _in_blocks(large.select("id", "n").distinct(), finer)
    return texts.where("blocks = 1").unionByName(large.select("id", "text").join(parts, "id"))


def _block_links(texts: DataFrame, verify: Callable) -> DataFrame:
    """For each set ``a`` and block comparison with verified links: their number ``n``, and a set ``b`` that stands for all they reach."""
    dealt = texts.select("family", "id", "block", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block", "text")
    return dealt.groupBy("family", "i", "j").applyInArrow(verify, "a long, b long, n long")


def _shared(parts: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    size, shingles = len(parts), np.concatenate(parts)
    order = np.argsort(shingles, kind="stable")
    owners = np.repeat(np.arange(size), [len(p) for p in parts])[order]
    first = np.flatnonzero(np.diff(shingles[order], prepend=~shingles[order[:1]]))
    holders = np.diff(first, append=len(owners))
    pairs = [np.empty(0, np.int64)]
    for n in range(2, RARE + 1):
        held = owners[first[holders == n][:, None] + np.arange(n)]
        pairs += [held[:, i] * size + held[:, j] for i in range(n) for j in range(i)]
    both = np.bincount(np.concatenate(pairs), minlength=size * size).reshape(size, size)
    both = both + both.T
    common = np.flatnonzero(holders > RARE)
    for some in (common[at : at + COLUMNS] for at in range(0, len(common), COLUMNS)):
        count = holders[some]
        at = np.repeat(first[some] - np.cumsum(count) + count, count) + np.arange(count.sum())
        held = np.zeros((size, len(some)), np.float32)
        held[owners[at], np.repeat(np.arange(len(some)), count)] = 1
        both += (held @ held.T).astype(np.int64)
    return both


def _verifier(percent: int) -> Callable[[pa.Table], pa.Table]:
    orders = (
        lambda s: s,
        lambda s: s[np.argsort(mix(s ^ np.uint64(0xD6E8FEB86659FD93)))],
        lambda s: s[np.argsort(mix(s ^ np.uint64(0xA0761D6478BD642F)))],
    )

    def verify(group: pa.Table) -> pa.Table:
        # Rows that repeat an id come with every text of that id.
        own = {}
        for id, block, text in zip(*(group[name].to_pylist() for name in ("id", "block", "text"))):
            if id not in own and len(shingles := shingle_set(text)) and _set_id(shingles) == id:
                own[id] = block, shingles
        ids, blocks, sets = np.array([*own], np.int64), np.array([b for b, _ in own.values()]), [s for _, s in own.values()]
        sizes = np.array([len(s) for s in sets])
        near = 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
        near &= blocks[:, None] != blocks if group["i"][0].as_py() != group["j"][0].as_py() else ~np.eye(len(ids), dtype=bool)
        for order in orders:
            if near.any():
                near &= _shared([order(s)[: _prefix_length(len(s), percent)] for s in sets]) > 0
        if near.any():
            both = _shared(sets)
            near &= 100 * both >= percent * (np.add.outer(sizes, sizes) - both)
        count, joined = near.sum(1), np.arange(len(ids))
        linked = np.flatnonzero(count)
        for one in linked:
            joined[np.isin(joined, joined[near[one]])] = joined[one]
        return pa.table({"a": ids[linked], "b": ids[joined[linked]], "n": count[linked]})

    return verify


def linked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: the size of its shingle set, the smallest id among its near copies, and how many different sets it links with."""
    return link_documents(documents(spark, base))
