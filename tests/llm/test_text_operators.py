"""Each operator against a plain version of itself, and on odd and empty tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

import corpus_pipeline
from chainlog.llm import decontaminate, jaccard_join, language_id, line_dedup, mixing, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s") for i, t in rows], SCHEMA)


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_links_equal_all_pairs(spark):
    rng, texts = random.Random(3), []
    for _ in range(25):
        base = words(rng, rng.choice([3, 8, 40, 120])).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = words(rng, 1)
            texts.append(" ".join(copy))
    rows = list(enumerate([*texts, None, "", texts[0].upper()]))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs(spark, rows)).collect()}
    sets, label = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if label[a] < label[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[b], changed = label[a], True
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_blocks_of_a_large_family_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 4)
    base = words(random.Random(4), 60).split()
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(30)]
    assert {r.component_id for r in jaccard_join.link_documents(docs(spark, rows)).collect()} == {0}


@pytest.mark.parametrize("block", [4, 512])
def test_every_link_is_counted(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", block)
    base = words(random.Random(4), 60).split()
    rows = [(i, " ".join([*base[:i], "changed", *base[i + 1 :]])) for i in range(30)]
    sets = [shingles(t) for _, t in rows]
    want = {i: sum(a is not b and 100 * len(a & b) >= 75 * len(a | b) for b in sets) for i, a in enumerate(sets)}
    # Copies and repeated rows add no set.
    got = jaccard_join.link_documents(docs(spark, [*rows, rows[3], (30, rows[5][1])])).collect()
    assert {(r.doc_id, r.n_links) for r in got} == {*want.items(), (30, want[5])}


def test_pipeline_decides_by_row_not_by_id(spark, scratch):
    rng = random.Random(9)
    one, two, three, leak = (words(rng, 40) for _ in range(4))
    rows = [(1, one), (1, one), (None, one), (2, one + " more"), (2, two), (3, three), (3, leak)]
    kept = corpus_pipeline.near_copies(spark, docs(spark, rows), scratch)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([(1, one), (2, two), (3, three), (3, leak)])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.benchmark_leaks(spark, kept, scratch)
    assert sorted((r.doc_id, r.text) for r in clean.collect()) == sorted([(1, one), (2, two), (3, three)])


def test_lines_equal_a_plain_version(spark):
    rng = random.Random(5)
    pool = [words(rng, 4) for _ in range(12)] + ["short", "  Padded line of text\t", "padded LINE of text"]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)))) for i in range(30)]
    holders = defaultdict(set)
    for i, text in rows:
        for line in text.split("\n"):
            holders[line.strip().lower()].add(i)
    want = {}
    for i, text in rows:
        lost = lambda x: len(x.strip()) >= 10 and min(holders[x.strip().lower()]) < i
        want[i] = "\n".join(x for x in text.split("\n") if not lost(x))
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, rows)).collect()}
    assert got == want


def test_targets_fill_up_to_the_caps(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 1000, 1.0), ("d", 5, 0.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in mixing.target_sizes(sources, 600, 2.0).collect()}
    assert got == {"a": 20.0, "b": 200.0, "c": 380.0, "d": 0.0}


def test_mix_meets_its_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randint(1, 60)), "en", "big" if i % 3 else f"s{i % 4}") for i in range(600)]
    table = spark.createDataFrame(rows, SCHEMA)
    weights = mixing.dealt_weights(table)
    mixed = mixing.mix(table, weights).collect()
    taken, target = defaultdict(int), {}
    for r in mixed:
        taken[r.source] += r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 2
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    again = mixing.mix(table.repartition(7), weights).collect()
    assert {(r.doc_id, r.copies) for r in mixed} == {(r.doc_id, r.copies) for r in again}


def test_weak_parts_count_only_together(spark):
    # Made-up credentials.
    alone = "visit https://example.com/login today"
    linked = "https://db.example.com user=service1 key Zx9kQ2mLw8Rt4Yv7Bn3cPq"
    far = "https://db.example.com " + "word " * 200 + "Zx9kQ2mLw8Rt4Yv7Bn3cPq"
    strong = 'password = "abcdef1" and token: abc'
    got = {r.doc_id: (len(r.base), [s.kind for s in r.spans]) for r in secrets.scan_secrets(docs(spark, list(enumerate([alone, linked, far, strong])))).collect()}
    assert got == {0: (0, []), 1: (0, ["endpoint", "identifier", "key"]), 2: (0, []), 3: (1, ["assign"])}


@pytest.mark.parametrize("before", [0, 140, 285])
def test_weak_parts_link_wherever_they_start(spark, before):
    # Made-up addresses and a made-up password.
    key = "password=hunter2hunter2"
    long, short = "https://files.example.org/" + "x" * 674, "https://files.example.org/x"
    texts = [f"{long} {key}", f"{short}{' ' * 288}{key}", f"{key}{' ' * 288}{long}", f"{short}{' ' * 301}{key}", f"{long}{' ' * 301}{key}"]
    found = secrets.scan_secrets(docs(spark, [(i, " " * before + t) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: sorted(s.kind for s in r.spans) for r in found} == {i: ["assign", "endpoint"] if i < 3 else ["assign"] for i in range(5)}


def test_leaks_are_found_whole_and_changed_in_a_word(spark):
    rng = random.Random(7)
    items = [(i, words(rng, 30) + ". " + words(rng, 8)) for i in range(60)]
    changed = items[3][1].split()
    changed[10] = "other"
    filler = words(rng, 500)
    rows = [(0, filler), (1, filler + " " + items[2][1] + " " + filler), (2, " ".join(changed)), (3, " ".join(items[4][1].split()[:12])), (4, None)]
    found = decontaminate.find_leaks(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 2), (2, 3)}


def held(part, text, size):
    """Share of a part's distinct runs of words that stand in a text, the plain way."""
    def runs(t, n):
        w = re.findall(r"\w+", t.lower())
        return {tuple(w[k : k + n]) for k in range(len(w) - n + 1)}

    size = min(size, len(part.split()))
    return len(runs(part, size) & runs(text, size)) / len(runs(part, size)) if size else 1.0


def test_leaks_equal_every_item_against_every_text(spark):
    rng = random.Random(12)
    items = [(i, words(rng, 30) + ". " + words(rng, rng.choice([1, 3, 8]), "stuvwxyz")) for i in range(40)] + [(40, words(rng, 12)), (41, ""), (42, None)]
    rows = []
    for i, item in items[:41]:
        question, _, answer = item.partition(". ")
        typo = question.split()
        typo[rng.randrange(len(typo))] = "typo"
        variants = [item, question + ". other words here", answer, " ".join(typo) + ". " + answer, question[: len(question) // 2]]
        rows += [(len(rows) + k, words(rng, rng.choice([0, 20, 300])) + " " + v + rng.choice([" ", "### "]) + words(rng, 30)) for k, v in enumerate(variants)]
    want = set()
    for doc, text in rows:
        for i, item in items[:41]:
            question, answer = decontaminate.question_and_answer(item)
            if held(question, text, 5) >= 0.75 and held(answer, text, 2) >= 0.5:
                want.add((doc, i))
    found = decontaminate.find_leaks(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert {5 * i for i in range(41)} <= {d for d, _ in want} and not {5 * i + 1 for i in range(40)} & {d for d, _ in want}


@pytest.mark.parametrize("n", [60, 65, 90, 149])
def test_repetition_at_the_end_of_a_text_shows(n):
    fresh = [f"w{i}" for i in range(n)]
    whole, worse = (quality.statistics(" ".join(text)) for text in (fresh, [*fresh[:-5], *["again"] * 5]))
    assert whole[10] == whole[11] == 1 and worse[10] == 56 / 60 and worse[11] < 1


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 40, "abcdefghij" if i % 2 else "klmnopqrst"), "x" if i % 2 else "y", "s") for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    named = language_id.identify(table.where("doc_id >= 300"), language_id.learn(table.where("doc_id < 300"))).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in named)
    rows = [(i, words(rng, 50) if i % 3 else words(rng, 50).upper() + " ###" * 9, None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, label int")
    scored = quality.score_quality(spark.createDataFrame(rows, SCHEMA), labels).where("doc_id >= 300").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 98


@pytest.mark.parametrize("empty", [False, True])
def test_odd_and_empty_tables(spark, odd_docs, empty):
    table = odd_docs.limit(0) if empty else odd_docs
    n = 0 if empty else 10
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two three four five six")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (6, 0), (2, None)], "doc_id long, label int")
    linked = jaccard_join.link_documents(table).collect()
    assert len(linked) == n and {r.component_id for r in linked if r.doc_id in (1, 2, 8)} <= {1}
    lines = line_dedup.dedup_lines(table)
    assert lines.columns == [*table.columns, "n_lines", "n_dropped"] and lines.count() == n
    mixed = mixing.mix(table, mixing.dealt_weights(table))
    assert mixed.count() == n and set(table.columns) <= set(mixed.columns)
    assert {r.doc_id for r in decontaminate.find_leaks(table, items).collect()} == (set() if empty else {1, 2, 8})
    assert decontaminate.find_leaks(table, items.limit(0)).count() == 0
    named = language_id.identify(table, language_id.learn(table)).collect()
    assert len(named) == n and all(r.lang_pred == "und" for r in named if r.doc_id in (3, 4, 5, 6))
    assert quality.score_quality(table, labels).where("score between 0 and 1").count() == n
    assert quality.score_quality(table, labels.limit(0)).where("score = 0.5").count() == n
    assert secrets.scan_secrets(table).count() == n


def test_texts_of_one_template_link_only_with_their_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 8)
    rng = random.Random(11)
    template = words(rng, 60)
    rows = [(i, f"{template} {words(rng, 60)}") for i in range(120)]
    rows += [(i, f"{template} {rows[i % 20][1][len(template) + 1 :]} more") for i in range(120, 160)]
    got = {r.doc_id: (r.component_id, r.n_links) for r in jaccard_join.link_documents(docs(spark, rows)).collect()}
    # Of the copies, the two of one text are one set.
    assert got == {i: (i % 20 if i >= 120 else i, int(i < 20 or i >= 120)) for i, _ in rows}


def test_texts_with_common_lines_are_compared_only_if_they_may_link(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 8)
    compared, verifier = spark.sparkContext.accumulator(0), jaccard_join._verifier

    def counting(percent):
        verify = verifier(percent)

        def run(group):
            compared.add(group.num_rows)
            return verify(group)

        return run

    monkeypatch.setattr(jaccard_join, "_verifier", counting)
    rng = random.Random(12)
    common = words(rng, 60)
    rows = [(i, f"{common} {words(rng, 60)}") for i in range(100)]
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(docs(spark, [*rows, (100, f"{rows[7][1]} more")])).collect()}
    assert got == {i: i for i, _ in rows} | {100: 7}
    assert compared.value == 2


@pytest.mark.parametrize("at", [0, 39, 53])
def test_long_keys_count_wherever_their_digit_stands(spark, at):
    # A made-up key, user name and address.
    key = "".join("7" if i == at else "aB"[i % 2] for i in range(54))
    text = f"https://db.example.com user=service1 {key}"
    found = secrets.scan_secrets(docs(spark, [(1, text), (2, text.replace("7", "x"))])).collect()
    assert {r.doc_id: [s.kind for s in r.spans] for r in found} == {1: ["endpoint", "identifier", "key"], 2: []}


def test_base_spans_equal_a_plain_version(spark):
    # Made-up credentials between made-up words.
    rng = random.Random(12)
    pieces = ["password = ", "Secret:", "api_key=\"", "TOKEN' : '", "abc", "hunter2x", "AKIA", "ABCDEFGHIJKLMNOPQ", "0123456789abcdef", "é🙂", " ", "\n", "=", "deadbeef" * 3]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(300)]
    rules = {
        "assign": (r"""((?:[Pp][Aa][Ss][Ss])(?:[Ww][Oo][Rr][Dd]|[Ww][Dd])|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    want = {}
    for i, text in enumerate(texts):
        spans = [(m.start(), place, m.end(), kind) for place, (kind, (rule, group, least)) in enumerate(rules.items()) for m in re.finditer(rule, text) if len(m[group]) >= least]
        want[i] = [(kind, start, end) for start, _, end, kind in sorted(spans)]
    got = secrets.scan_secrets(docs(spark, list(enumerate(texts)))).collect()
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.base] for r in got} == want


@pytest.mark.parametrize("hot", [1, 3])
def test_lines_that_most_documents_hold_are_dropped_alike(spark, monkeypatch, hot):
    monkeypatch.setattr(line_dedup, "HOT", hot)
    rows = [(i, f"a line that all hold\nonly in {i} and here\na line of pairs {i // 2}") for i in range(20)]
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs(spark, rows)).collect()}
    assert got == {i: "\n".join(t.split("\n")[: 3 - i % 2][i > 0 :]) for i, t in rows}


def test_pipeline_keeps_columns_named_like_its_own(spark, tmp_path):
    rng = random.Random(13)
    pool = {lang: [words(rng, 1, letters) for _ in range(300)] for lang, letters in (("x", "abcdefghij"), ("y", "klmnopqrst"))}
    rows = [(i, " ".join(rng.choices(pool[lang], k=40)), lang, f"s{i % 3}") for i, lang in enumerate("xy" * 40)]
    table = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "length(text) as n_chars", "doc_id + 1 as score", "doc_id + 2 as size", "doc_id + 3 as copy", "doc_id + 4 as n_lines", "doc_id + 5 as _row")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == [*table.columns, "copy_"]
    kept = mixed.collect()
    assert kept and all((r.score, r["size"], r["copy"], r.n_lines, r._row) == tuple(r.doc_id + k for k in range(1, 6)) for r in kept)
