"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from chainlog.llm import variants


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(counts):
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def changed(rng, word):
    at, letter = rng.randrange(len(word) + 1), rng.choice("abcéß")
    return rng.choice([word[:at] + letter + word[at:], word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :]])


@pytest.mark.parametrize("frequent, letters", [(24, "abcdefghijklmn"), (3, "abé"), (1, "ab"), (0, "abcdefghij")])
def test_groups_equal_all_pairs(spark, monkeypatch, frequent, letters):
    monkeypatch.setattr(variants, "FREQUENT", frequent)
    rng = random.Random(frequent)
    words = {"".join(rng.choices(letters, k=rng.choice([5, 6, 7, 9, 14]))) for _ in range(90)}
    for _ in range(3):
        words |= {changed(rng, w) for w in rng.sample(sorted(words), 60)}
    counts = {w: rng.choice([4, 5, 6, 30, 31, 200, 1500]) for w in words}
    texts = [" ".join([w] * n) for w, n in counts.items()]
    docs = spark.createDataFrame([(t.upper() if t.isascii() else t,) for t in texts], "text string")
    got = {tuple(r) for r in variants.group_variants(docs).collect()}
    assert got == plain_groups({w: n for w, n in counts.items() if len(w) >= 6 and n >= 5})


def test_words_are_whole_runs_of_letters(spark):
    rows = ["Größer, größer; GRößER größer-1 größer\n" * 2, None, "", "short", "ÄRGERN ärgern " * 5, "naïveté" * 20_000, "漢字abcdef漢字abcdef " * 3]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").selectExpr("*", "1 as word", "2 as n")
    want = Counter({"größer": 10, "Ärgern": 5, "ärgern": 5, "abcdef": 6})
    assert {r.word: r.n for r in variants.count_words(docs).collect()} == want
    assert {r.word: r.n_near for r in variants.group_variants(docs).collect()} == {"größer": 0, "Ärgern": 1, "ärgern": 1, "abcdef": 0}
    assert variants.group_variants(docs.limit(0)).count() == 0
