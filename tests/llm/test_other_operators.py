"""Neighbour search, article extraction and chat formatting on small rows that the tests build."""

import hashlib
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogspark.llm.articles import article_text, extract_articles, main_container, text_blocks
from catalogspark.llm.chats import canonical_turns, conversation_digests, escape, format_chats, unescape
from catalogspark.llm.neighbours import nearest_neighbours


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(1)
    centre = rng.normal(size=(20, 12))
    x = centre[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 12)) * 0.4
    x[500:900] = x[500]
    odd = [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] + [1.0] * 11), (9003, [float("inf")] * 12), (9004, [None] + [1.0] * 11), (9005, [1.0]), (None, [1.0] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, 10).collect()
    assert len(got) == 150 * 10
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        assert r.score == pytest.approx(x[r.query_id] @ x[r.vec_id])
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, ids in found.items():
        score = np.round(x @ x[q], 9)
        score[q] = -np.inf
        hits += len(set(ids) & set(np.lexsort((np.arange(3000), -score))[:10].tolist()))
    assert hits >= 0.9 * len(got)
    few = nearest_neighbours(vectors.filter("vec_id < 3 or vec_id > 8999"), F.lit(True), 10)
    assert few.count() == 6
    assert nearest_neighbours(vectors.filter("vec_id >= 9000"), F.lit(True), 10).filter("vec_id < 9005").count() == 0
    assert nearest_neighbours(vectors.filter("false"), F.lit(True), 10).count() == 0


# A made-up page with the usual parts around an article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<div class="cookie-notice">We use cookies</div><header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
<div class="col-1"><article class="post-%d"><h1>Title &amp; more</h1><p>One <b>two</b>&nbsp;three<br>four<p>Five &lt;six&gt;
<ul><li>a<li>b</ul><div class="share">Tweet</div></article><section id="comments"><p>first!</p></section></div>
<aside>Other</aside><footer>&copy; us</footer></body></html>"""


def test_articles_without_what_surrounds_them(spark):
    rows = [(i, f"https://www.example.com/{i}", PAGE % i, "x") for i in range(5)]
    rows += [(10, None, None, "x"), (11, "no address", "", "x"), (12, "http://other.example.org", "plain text\n only", "x"), (13, None, "<p>open <a href='", "x"), rows[0]]
    out = extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, host string"))
    got = {r.page_id: r.article for r in out.select("row.page_id", "row.host", "article").collect()}
    assert out.count() == len(rows)
    assert all(got[i] == "Title & more\nOne two three four\nFive <six>\na\nb" for i in range(5))
    assert got[10] == got[11] == "" and got[12] == "plain text only"


def test_a_name_alone_does_not_remove_the_article():
    long, short = "The article has many words. " * 9, "A few more."
    side = f'<div class="sidebar">{short}</div><div id="comments"><article class="comment">{short}</article></div>'
    for page in (f'<div class="layout has-sidebar"><article>{long}</article>{side}</div>', f'<div class="layout has-sidebar"><p>{long}</p>{side}</div>',
                 f'<div class="widget"><main>{long}</main></div>{side}', f'<article>{long}</article><div class="left-sidebar">{long * 3}</div>',
                 f'<main><div class="text with-sidebar">{long}{side}</div></main>',
                 f'<div>{long}</div><div id="comments">{long * 9}</div>'):
        assert article_text(text_blocks(page), None) == long.strip(), page


def test_a_form_around_the_page_and_formulas_stay():
    long, short = "The article has many words. " * 9, "Your name and a few words"
    form = f'<form action="/send"><p>{short}</p><input name="q"><button>Send</button></form>'
    for inner in (f"<article>{long}</article>", f"<div>{long}</div>"):
        assert article_text(text_blocks(f'<body><form id="aspnetForm">{inner}</form></body>'), None) == long.strip()
        assert article_text(text_blocks(f"<body>{inner}{form}</body>"), None) == long.strip()
    assert article_text(text_blocks(f"<article>{long}{form}</article>"), None) == long.strip()
    formula = "<math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math>"
    assert article_text(text_blocks(f"<article><p>{long} {formula}</p></article>"), None) == f"{long}a=2"


def test_no_part_of_an_article_is_lost():
    long, lead = "The article has many words. " * 9, "It starts with a lead."
    parted = text_blocks(f'<div class="page"><div class="lead">{lead}</div><div class="text">{long}</div></div>')
    assert article_text(parted, main_container(parted)) == f"{lead}\n{long.strip()}"
    usual = main_container(text_blocks(f"<article>{long}</article>"))
    other = text_blocks(f"<article>{lead}</article><div>{long}</div>")
    assert article_text(other, usual) == f"{lead}\n{long.strip()}"


def test_hosts_tell_what_surrounds_their_articles(spark):
    # Made-up hosts without telling element or class names: a menu, links that differ by page, and a line at the bottom.
    def page(host, i):
        text = f"<p>Story {i} of {host} has many words of its own.</p><p>It ends {'so ' * i}here.</p>"
        menu, more = '<a href="/">Start</a> | <a href="/all">All stories</a>', f'<ul><li><a href="/{i + 1}">Story {i + 1}</a></ul>'
        if host == "plain":
            return f"<body><div>{menu}</div><div>{text}</div><div>{more}</div><div>Made by us in 2001.</div></body>"
        return f'<body><div class="a1">{menu}</div><div class="b"><div class="c{i}">{text}</div>{more}</div><div class="a2">Made by us in 2001.</div></body>'

    def story(host, i):
        return f"Story {i} of {host} has many words of its own.\nIt ends {'so ' * i}here."

    rows = [(h, i, f"https://{h}.example.com/{i}", page(h, i)) for h in ("plain", "named") for i in range(8)]
    # One page stored five times says nothing about its host, and neither do two pages.
    rows += [("copies", 1, "https://copies.example.com/1", "<div>Always the same.</div><div>And more.</div>")] * 5
    rows += [("two", i, f"https://two.example.com/{i}", f"<div>Both say this.</div><p>Page {i}.</p>") for i in range(2)]
    rows += [("links", i, f"https://links.example.com/{i}", f'<div><a href="/{i}">Only link {i}</a></div>') for i in range(4)]
    rows += [("none", 0, None, None)]
    got = {(r.site, r.i): r.article for r in extract_articles(spark.createDataFrame(rows, "site string, i int, url string, html string").repartition(3))
           .select("row.site", "row.i", "article").collect()}
    assert all(got[h, i] == story(h, i) for h in ("plain", "named") for i in range(8))
    assert got["copies", 1] == "Always the same.\nAnd more." and got["two", 1] == "Both say this.\nPage 1."
    assert got["links", 2] == "Only link 2" and got["none", 0] == ""
    assert extract_articles(spark.createDataFrame([], "url string, html string")).count() == 0


def test_chat_layouts_give_the_same_turns():
    want = [("user", "q"), ("assistant", "a")]
    for record in ({"prompt": "q", "completion": "a"}, {"instruction": "q", "input": "", "output": "a"},
                   {"messages": [{"role": r, "content": t} for r, t in want]}, {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]}):
        assert canonical_turns(record)[1] == want
    assert canonical_turns({"something": 1})[1] is None


def test_escaping_is_reversible():
    for text in ("<|im_end|>", "<\\|x", "<\\\\|", "<<||", "|<|", "<", "plain"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_conversations_read_back(spark):
    # Made-up turns, some of which try to end themselves.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "assistant", None), (2, None, None, "x"),
             (2, 3, "a\nb", "<|n|>"), (2, 3, "a\nb", "<|n|>"), (None, 0, "assistant", "é")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        learnt = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own) and got[conv].loss_chars == len(learnt)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
    records = spark.createDataFrame([(1, json.dumps({"prompt": "q", "response": "a"})), (2, "{broken"), (3, None), (4, "{}")], "id long, record string")
    out = format_chats(records).select("row.id", "layout", "formatted").collect()
    assert [r.id for r in out].count(1) == 2 and {r.id for r in out if r.formatted is None} == {2, 3, 4}
