"""SimHash links against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from chainlog.llm import simhash


def plain_print(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest id that links reach, for every id."""
    label, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] < label[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    label[b], changed = label[a], True
    return label


def test_words_that_differ_in_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 300)
    near = simhash.codewords(words)
    for i in range(23):
        for j in range(i + 1):
            other = simhash.codewords(words ^ (1 << i) ^ (0 if i == j else 1 << j))
            assert (near[:, :, None] == other[:, None, :]).any((1, 2)).all()


@pytest.mark.parametrize("bits", [0, 1, 2, 3, 4])
def test_near_fingerprints_share_a_key(bits):
    rng = np.random.default_rng(bits)
    one = rng.integers(0, 1 << 64, 2000, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, bits, replace=False)) for _ in one], np.uint64)
    (a, of_a), (b, of_b) = simhash.keys(one), simhash.keys(one ^ flips)
    shared = {*zip(a.tolist(), of_a.tolist())} & {*zip(b.tolist(), of_b.tolist())}
    assert {owner for _, owner in shared} == {*range(len(one))}


def test_links_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(30):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([2, 30, 300]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(["Other", "word", base[0].upper()])
            texts.append(" ".join(copy))
    rows = [*enumerate([*texts, None, "", " \t\n", texts[0].upper(), "very long " * 50_000])]
    prints = {i: plain_print(t) for i, t in rows}
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as print", "2 as first", "3 as key").repartition(3)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.link_fingerprints(docs).collect()}
    groups = plain_groups(prints)
    assert len({*groups.values()}) < len(rows) - 20
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(2, "one two"), (2, "one two"), (None, "ONE two"), (None, "alone here"), (1, None)], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in simhash.link_fingerprints(docs).collect()]
    assert sorted(got, key=str) == sorted([(2, 2), (2, 2), (None, 2), (None, None), (1, 1)], key=str)
    assert simhash.link_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [2, 8, 9, 400])
def test_groups_of_any_size_keep_what_links_connect(size):
    rng = np.random.default_rng(size)
    centres = rng.integers(0, 1 << 64, 6, dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 6, size)] ^ (np.uint64(1) << rng.integers(0, 64, size).astype(np.uint64)))
    a, b = simhash._links(np.zeros(len(prints), np.int32), prints)
    label = {int(p): int(p) for p in prints}
    for _ in range(len(prints)):
        for x, y in zip(a.tolist(), b.tolist()):
            label[x] = label[y] = min(label[x], label[y])
    want = plain_groups({int(p): int(p) for p in prints})
    assert label == want
