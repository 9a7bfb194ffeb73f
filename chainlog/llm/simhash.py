"""Finding near copies by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlog.llm.texts import documents
from chainlog.operators.components import connected_components
from chainlog.sources.store import work_dir

#: Words in a shingle, and the seed of its hash.
SIZE = 4
SEED = 42
#: Bits in which linked fingerprints may differ.
BITS = 4
#: Generator polynomial and length of the binary Golay code; any word is within 3 bits of one codeword.
GOLAY = 0b101011100011
LENGTH = 23
#: First bit and length of the parts of a fingerprint that are decoded.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Groups up to this size are compared pair by pair, many groups at once.
SMALL = 8


def fingerprint(text: bytes | None) -> int:
    """The 64-bit SimHash of a text's 4-word shingles, repeats included; 0 without words.

    Only A-Z are lower-cased.  A bit is 1 if more than half of the shingles'
    hashes have it; a text of fewer words is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.concatenate(([0], ends[:-1])), ends[min(SIZE, len(words)) - 1 :] - 1
    ones, total = np.zeros(64, np.int64), len(ends)
    for at in range(0, total, 1 << 16):
        some = slice(at, min(at + (1 << 16), total))
        hashes = [xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts[some].tolist(), ends[some].tolist())]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _remainders(words: np.ndarray) -> np.ndarray:
    """The remainders of 23-bit words divided by the generator polynomial; 0 for codewords."""
    left = words.copy()
    for bit in reversed(range(11, LENGTH)):
        left ^= (left >> bit & 1) * (GOLAY << (bit - 11))
    return left


def _nearby() -> np.ndarray:
    """For each remainder, the errors of up to 4 bits that lead to a codeword: one, or six; free places repeat the first."""
    errors = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(LENGTH), n)], np.int64)
    table = np.full((1 << 11, 6), -1, np.int64)
    filled = np.zeros(1 << 11, int)
    for error, rest in zip(errors, _remainders(errors)):
        table[rest, filled[rest]] = error
        filled[rest] += 1
    return np.where(table < 0, table[:, :1], table)


NEARBY = _nearby()


def codewords(words: np.ndarray) -> np.ndarray:
    """The numbers of the codewords within 4 bits of each 23-bit word, six a word, some repeated.

    Words that differ in up to 2 bits have at least one in common.
    """
    return (words[:, None] ^ NEARBY[_remainders(words)]) >> 11


def keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, at least one in common for any two that differ in up to 4 bits, and the place of each key's owner.

    Of three segments with 4 errors between them, some two have 2 or fewer
    together, so these two meet on a codeword each.
    """
    near = [codewords((prints >> np.uint64(at)).astype(np.int64) & ((1 << size) - 1)) for at, size in SEGMENTS]
    found = []
    for pair, (a, b) in enumerate(combinations(near, 2)):
        both = (pair << 24) | (a[:, :, None] << 12) | b[:, None, :]
        found.append(both.reshape(len(prints), 36))
    rows = np.sort(np.concatenate(found, 1), 1)
    new = np.ones(rows.shape, bool)
    new[:, 1:] = rows[:, 1:] != rows[:, :-1]
    return rows[new], np.nonzero(new)[0]


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= BITS


def _tree(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group which links connect: each is compared only with those not reached yet."""
    left, found = prints, [(prints[:0], prints[:0])]
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = _close(left, one)
            if near.any():
                found.append((np.full(near.sum(), one), left[near]))
                reached += left[near].tolist()
                left = left[~near]
    return tuple(np.concatenate(side) for side in zip(*found))


def _links(key: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys, given in the order of the keys."""
    starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1))
    sizes = np.diff(starts, append=len(key))
    small = np.repeat(sizes <= SMALL, sizes)
    k, p = key[small], prints[small]
    found = []
    for lag in range(1, SMALL):
        a, b = p[:-lag], p[lag:]
        linked = (k[:-lag] == k[lag:]) & _close(a, b)
        found.append((a[linked], b[linked]))
    found += [_tree(prints[at : at + size]) for at, size in zip(starts[sizes > SMALL], sizes[sizes > SMALL])]
    return tuple(np.concatenate(side) for side in zip(*found))


def _printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text) for text in batch.column(1).cast(pa.binary()).to_pylist()], np.uint64)
        yield pa.RecordBatch.from_pydict({"doc": batch.column(0), "print": pa.array(prints.view(np.int64))})


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        for at in range(0, len(prints), 1000):
            key, owner = keys(prints[at : at + 1000])
            yield pa.RecordBatch.from_pydict({"key": pa.array(key.astype(np.int32)), "print": pa.array(prints[at + owner].view(np.int64))})


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of the groups that stream by in the order of their keys; the last group of a batch waits for the next."""
    key, prints = np.empty(0, np.int32), np.empty(0, np.uint64)

    def found(key: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = _links(key, prints)
        return pa.RecordBatch.from_pydict({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    for batch in batches:
        key = np.concatenate((key, batch.column(0).to_numpy()))
        prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
        whole = np.searchsorted(key, key[-1]) if len(key) else 0
        if whole:
            yield found(key[:whole], prints[:whole])
            key, prints = key[whole:], prints[whole:]
    if len(key):
        yield found(key, prints)


def link_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` for every document.

    Two documents link if their fingerprints differ in 4 bits or fewer;
    ``component_id`` is the smallest id that links reach, the document's own
    included.  ``fingerprint`` has 16 hex digits.

    1. Exact copies have one fingerprint, which is compared once however many
       there are.
    2. A fingerprint is cut into three segments, and each is decoded to the
       codewords of the binary Golay code nearby.  Pairs of these are the keys
       on which fingerprints meet.
    3. Those that share a key are verified.  A group gives a tree of links
       rather than all pairs, so a large family of copies costs little more than
       its members.  Groups hold 8 bytes for each different fingerprint.

    NULL texts and texts without words have fingerprint 0 and link like any
    other.  Rows that repeat an id are each a document of that id; those without
    an id get the smallest id that they link with, or none.
    """
    work_dir(docs.sparkSession)
    printed = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(_printed, "doc long, print long").checkpoint()
    first = printed.groupBy("print").agg(F.min("doc").alias("first"))
    keyed = first.select("print").mapInArrow(_keyed, "key int, print long")
    links = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_linked, "a long, b long")
    rooted = first.join(connected_components(links, "a", "b").withColumnRenamed("node", "print"), "print", "left")
    rooted = rooted.withColumn("root", F.coalesce("component", "print"))
    roots = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("print", "root").join(roots, "root").select("print", "component_id")
    hexed = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return printed.join(named, "print").select(F.col("doc").alias(key), hexed.alias("fingerprint"), "component_id")


def fingerprinted_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near copies."""
    return link_fingerprints(documents(spark, base))
