from __future__ import annotations

import random

import numpy as np
import pytest

from chainlog.llm import chat, pages, top_k

EVENTS = "conversation long, seq long, message string, kind string, role string, text string"


def test_log_folds_deltas_edits_and_regenerations(spark):
    # Made-up chat turns.
    log = [
        (1, 1, "q", "message", "user", "helo"), (1, 2, "a", "delta", "assistant", "wrong"), (1, 3, "q", "edit", None, "hello"),
        (1, 4, "a", "regenerate", None, None), (1, 6, "a", "delta", None, "there"), (1, 5, "a", "delta", None, "hi "), (2, 1, "x", "message", None, None),
    ]
    rendered = chat.render(chat.fold_messages(spark.createDataFrame(log, EVENTS)))
    got = {r.conversation: [(m.role, m.text) for m in r.turns] for r in rendered.select("conversation", chat.parsed(rendered.formatted).alias("turns")).collect()}
    assert got == {1: [("user", "hello"), ("assistant", "hi there")], 2: [("", "")]}


def test_texts_with_control_strings_come_back_whole(spark):
    rng = random.Random(1)
    parts = ["<", "|", "\\", "\n", "<|im_end|>", "<|im_start|>", "<\\|", "assistant", "é", "😀", " "]
    rows = [(c, t, rng.choice(["user", "assistant", "a\nb", "<|n|>"]), "".join(rng.choices(parts, k=9))) for c in range(80) for t in range(4)]
    rendered = chat.format_log(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in rendered.select("*", chat.parsed(rendered.formatted).alias("turns")).collect():
        own = [(role, text) for c, _, role, text in rows if c == r.conversation]
        assert [(m.role, m.text) for m in r.turns] == own
        assert "".join(s.text for s in r.segments) == r.formatted
        assert sum(s.loss for s in r.segments) == sum(role == "assistant" for role, _ in own)


PAGES = [
    (1, """<body><nav><a href=x>Home</a></nav><article><header>Head</header><h1>T</h1><p>A &amp; b<b>c</b>\n\n d<p>Next.<script>x="</p>"</script>
        <aside>Side text that is rather long.</aside><div class=advert>Buy</div><section id="comments"><p>A reader says many words here.</p></section></article><footer>f</footer>""", "T A & bc d Next."),
    (2, """<div class="sidebar"><p>Read this long teaser about something that happened to a person yesterday.</p></div><div id="content">
        <h1>Title</h1><p>A paragraph that is long enough to be seen as text of an article by anyone.</p><ul><li>item</li></ul></div>""",
     "Title A paragraph that is long enough to be seen as text of an article by anyone. item"),
    (3, None, ""), (4, "", ""), (5, '<p class="' + "<" * 5000, None), (6, "<div>" * 3000, ""),
]


def test_main_text_of_made_up_pages(spark):
    table = spark.createDataFrame([(i, h, 1) for i, h, _ in PAGES], "page_id long, html string, tree long")
    got = {r.page_id: r.text for r in pages.extract(table, pages.learn(table)).collect()}
    assert all(got[i] == text for i, _, text in PAGES if text is not None)
    assert pages.extract(table.limit(0), pages.learn(table.limit(0))).count() == 0


STORY = "<h1>Title</h1>" + "<p>A paragraph that is long enough to be seen as text of an article by anyone.</p>" * 3
ASIDE = '<div class="sidebar"><p>Read this teaser about a person.</p></div>'


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="has-sidebar"><article>{STORY}</article>{ASIDE}</body>',
        f'<body class="has-sidebar"><div id="content">{STORY}</div>{ASIDE}</body>',
        f'<body><div class="content-sidebar-wrap"><main><article class="post share">{STORY}</article></main>{ASIDE}</div></body>',
        f'<body><div class="content-sidebar-wrap"><div class="entry">{STORY}</div>{ASIDE}</div></body>',
        f'<body><article>{STORY}{"<div class=ad>Buy this now.</div>" * 9}</article><div class="related"><article><p>Another story.</p></article></div></body>',
    ],
)
def test_names_of_wrappers_do_not_cost_the_article(page):
    tree = pages.Tree(page)
    assert tree.text(pages.Model(*pages._prior()).content([tree])[0]) == pages.Tree(STORY).text(np.ones(9, bool))
    states = pages.marked(tree)
    assert states is None or pages.CONTENT in states


@pytest.mark.parametrize("queries", [4096, 7])
def test_search_equals_all_scores(spark, monkeypatch, queries):
    monkeypatch.setattr(top_k, "QUERIES", queries)
    rng = random.Random(2)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(rng.choice([12, 12, 9]))]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, []), (304, rows[10][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k.search(table, table.where("vec_id % 20 = 0")).collect())
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in [*rows, (303, []), (304, rows[10][1])]}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        want += [(q, at + 1, i, -s) for at, (s, i) in enumerate(scores[:10])]
    assert got == sorted(want)
    assert top_k.search(table.limit(0), table.limit(0)).count() == 0
