"""Byte-level BPE, main text of pages, and near-duplicate vectors."""

import re
import time

import numpy as np
import pytest

from ebbflow.llm import bpe, html_text, vectors
from tests.llm.conftest import prose


def test_ids_match_whole_text_encoding_and_decode_back(spark, odd_docs, no_docs, monkeypatch):
    ranks = bpe.read_ranks()
    extra = [(20, "it's  we'll\n\n x y \x1c z<|endoftext|>"), (21, "퟿́ ½² 12345 ''s")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(extra, "a long, b string"))
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    whole = bpe._encoding(ranks)
    want = sorted((r.doc_id or 0, whole.encode_ordinary(r.text or ""), (r.text or "").encode())
                  for r in docs.collect())
    assert sorted((r.doc_id or 0, list(r.ids), bytes(r.decoded)) for r in found) == want
    assert bpe.encode(no_docs, ranks).count() == 0
    blank = docs.where("text is null")
    assert [list(r.ids) for r in bpe.encode(blank, ranks).collect()] == [[], []]


PAGE = """<!doctype html><html><body class="has-sidebar"><header><h2>Site</h2></header>
<div id="cookie-notice">We use cookies for a great many things that take long to tell.</div>
<main><article><h1>Caf&eacute; &amp; bar</h1><p>First  para<br>more &lt;b&gt; <a href=x>link</a>.</p>
<form><label>Mail</label><input></form><aside>Related</aside><script>var a = "<p>no</p>";</script>
<p>Yes.<div class="comments"><p>Nice post</p></div></article></main><footer>(c)</footer>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame(
        [(1, "u", PAGE), (2, None, None), (3, "u", ""), (None, "u", "<p"), (4, "u", "<nav>Menu</nav>"),
         (5, "u", f"<div><a>Home</a></div><div>{prose(1, 90)}</div><div><a>Next</a></div>")],
        "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract(pages.selectExpr("*", "1 as text")).collect()}
    assert found[1] == "Café & bar\nFirst para more <b> link.\nYes."
    assert found[5] == prose(1, 90)
    assert found[2] == found[3] == found[4] == ""
    assert html_text.extract(pages.where("false")).count() == 0


def test_wrappers_named_after_what_stands_beside_the_article():
    tree, text = html_text.train(), prose(2, 60)
    teaser = f'<div class="related"><article><p>{prose(3, 30)}</p></article></div>'
    for before, after in (('<div class="content-sidebar-wrap"><main>', "</main></div>"),
                          ('<main><h1>Title</h1><div class="has-sidebar"><article>', "</article></div></main>"),
                          ('<form id="page"><article class="post category-social">', "</article></form>"),
                          ("<main>", "</main>")):
        for more in ("", teaser):
            page = f"{before}<p>{text}</p>{more}{after}<footer>(c)</footer>"
            assert html_text.main_text(page, tree).replace("Title\n", "") == text
    assert html_text.main_text(f'<div class="sidebar"><p>{text}</p></div><p>(c)</p>', tree) == ""


def test_options_without_end_tag_hide_nothing_else():
    page = f'<main><datalist><option value="a"><option>b</datalist><p>{prose(2, 60)}</p></main>(c)'
    assert html_text.main_text(page, html_text.train()) == prose(2, 60)


#: Pages as fragments, each marked by hand with + if it belongs to the main text.
MARKED = [
    ["+<article><h1>{2}</h1>", "+<p>{40}</p>", "+<p>{50}</p></article>"],
    ["+<main><p>{50}</p></main>"],
    ["+<p>{60}</p>"],
    ["+<h1>{5}</h1>", "+<p>{45}</p>", "+<p>{50}</p>"],
    ["-<nav><a>{1}</a></nav>", "+<article><p>{30}</p>", "+<p>{3}</p>", "+<ul><li><a>{4}</a></li></ul></article>"],
    ["-<header>{6}</header>", "+<article><p>{80}</p>", "+<blockquote>{9}</blockquote></article>",
     "-<div class='comments'><p>{70}</p></div>", "-<footer>{8}</footer>"],
    ["-<nav><li><a>{2}</a></li></nav>", "-<aside>{40}</aside>"],
    ["-<script>if (a < b) '<p>{30}</p>'</script>", "+<p title='a > b'>{25}</p>", "+<p>{30}", "-<!-- <p>{20}</p> -->"],
]


@pytest.mark.parametrize("page", MARKED)
def test_blocks_marked_by_hand(page):
    html, kept = "", []
    for at, part in enumerate(page):
        words = prose(at, int(re.search(r"\{(\d+)\}", part)[1]))
        html += re.sub(r"\{\d+\}", words, part[1:])
        kept += [words] if part[0] == "+" else []
    assert html_text.main_text(html, html_text.train()) == "\n".join(kept)


@pytest.mark.parametrize("piece", ["<a", '<a "', "<a b='", "<!--", "<script>", "<", "</p>", "&",
                                   "<div>", "<b><div></p>"])
def test_broken_pages_take_time_in_proportion(piece):
    page = piece * (1_000_000 // len(piece))
    began = time.process_time()
    html_text.main_text(page, html_text.train())
    assert time.process_time() - began < 5


def test_links_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(4)
    centres = random.normal(size=(30, 16))
    rows = np.concatenate([c + random.normal(size=(n, 16)) * 0.12 for c, n in zip(
        centres, random.integers(1, 40, 30))])
    labels = random.integers(0, 2, len(rows))
    docs = spark.createDataFrame([(i, r.tolist(), int(y)) for i, (r, y) in enumerate(zip(rows, labels))],
                                 "vec_id long, embedding array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.minimum(root, np.where(near, root, len(rows)).min(axis=1))
    for block in (2048, 7):  # 7: inverted lists are divided into many blocks
        monkeypatch.setattr(vectors, "BLOCK", block)
        found = sorted(vectors.near_duplicate_vectors(docs).collect())
        recall = sum(r.n_links for r in found) / near.sum()
        assert 0.9 <= recall <= 1
        assert np.mean([r.component_id == root[r.vec_id] for r in found]) >= 0.9


def test_links_within_a_large_group_of_near_copies(spark):
    random = np.random.default_rng(6)
    rows = random.normal(size=(1500, 64))
    rows[::3] = rows[0] + random.normal(size=(500, 64)) * 0.11
    docs = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)],
                                 "vec_id long, embedding array<double>, label int")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    pairs = (unit @ unit.T >= 0.98).sum() - len(rows)
    found = vectors.near_duplicate_vectors(docs).collect()
    assert pairs > 100_000 and 0.9 <= sum(r.n_links for r in found) / pairs <= 1


def test_odd_vectors_link_with_nothing(spark):
    one, nan, inf = [1.0, 2.0], float("nan"), float("inf")
    rows = [(1, one, 1), (2, one, 1), (2, one, 1), (3, one, None), (4, None, 1), (5, [0.0, 0.0], 1),
            (6, [1.0, None], 1), (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [], 1),
            (10, [1.0, 2.0, 0.0], 1), (None, one, 1)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept)
             for r in vectors.near_duplicate_vectors(docs).collect()}
    assert found[1] == (1, 1, True) and found[2] == (1, 1, False)
    assert all(found[i] == (0, i, True) for i in range(3, 11))
    assert vectors.near_duplicate_vectors(docs.where("false")).count() == 0
    assert vectors.near_duplicate_vectors(docs.where("vec_id = 5")).count() == 1
