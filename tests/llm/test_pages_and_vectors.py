"""Page and vector operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riboframe.llm.page_text import page_text
from riboframe.llm.vector_duplicates import vector_near_duplicates
from riboframe.llm.vector_search import search_block, top_k
from riboframe.llm.warc_archive import archive_path, read_archives, write_archives

PAGES = "page_id long, url string, html string, row string"


def test_page_text_keeps_the_article_only(spark):
    def page(n):
        return (f"<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a href='/'>Home</a></nav>"
                f"<div class='cookie-notice'>We use cookies</div><article><h1>Title {n}</h1><p>A &amp; b\n <b>bold</b>&eacute;"
                f"<p>Second<script>var a='</p>';</script> part<form><input>Send</form><aside>See also</aside></article>"
                f"<section id=comments><article>first!</article></section><footer>&copy; me</footer></body></html>")
    rows = [(n, f"http://a.example/{n}", page(n), None) for n in range(6)]
    rows += [(6, None, None, None), (7, "not a url", "", None), (8, "http://b.example", "just <i>text</i> <", None)]
    got = {r["row"]["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[3] == "Title 3 A & b boldé Second part"
    assert got[6] == got[7] == "" and got[8] == "just text <"


def test_page_text_keeps_an_article_in_a_marked_wrapper(spark):
    def page(n, before, after):
        return (f"<html><body>{before}<div class='menu'>" + "<a href='/x'>A long list of links</a> " * 20 + "</div>"
                f"<div class=text><h1>Title {n}</h1><p>Running text of page {n}.</p></div>"
                f"<div class='sidebar'>See also</div>{after}<div class=footer>Imprint</div></body></html>")
    wrappers = {"form": ("<form action=x>", "</form>"), "marked": ("<div class='content no-sidebar'>", "</div>"),
                "both": ("<form><div class='content no-sidebar'>", "</div></form>"), "none": ("", "")}
    rows = [(n, f"http://{host}.example/{n}", page(n, *around), host) for host, around in wrappers.items() for n in range(5)]
    got = page_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {(r["row"]["row"], r["text"]) for r in got} == {
        (host, f"Title {n} Running text of page {n}.") for host in wrappers for n in range(5)}


def test_page_text_keeps_title_and_lead_next_to_a_long_body(spark):
    def page(n):
        return (f"<html><body><div class=top>Name of the site</div><div class=content><h1>Title {n}</h1><p class=lead>Lead {n}</p>"
                f"<div class=body>{f'Text {n} ' * 60}</div></div><div class=end>All rights reserved</div></body></html>")
    rows = [(n, f"http://a.example/{n}", page(n), None) for n in range(8)]
    got = {r["row"]["page_id"]: r["text"] for r in page_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert got == {n: f"Title {n} Lead {n} " + " ".join([f"Text {n}"] * 60) for n in range(8)}


def test_page_text_leaves_out_comments_longer_than_the_article(spark):
    def page(n, tag):
        comments = "".join(f"<li class=comment><{tag}>Reader {k} on {n}: {'long words ' * 30}</{tag}></li>" for k in range(3))
        return (f"<html><body><{tag} class='post no-sidebar'><h1>Title {n}</h1><p>Story {n}</p></{tag}>"
                f"<ol id='comment-list'>{comments}</ol></body></html>")
    rows = [(n, f"http://{tag}.example/{n}", page(n, tag), None) for tag in ("article", "div") for n in range(5)]
    got = page_text(spark.createDataFrame(rows, PAGES)).collect()
    assert len(got) == 10 and all(r["text"] == f"Title {r['row']['page_id']} Story {r['row']['page_id']}" for r in got)


def test_page_text_keeps_what_only_looks_like_a_menu(spark):
    page = ("<article><p title=it's>One</p><p class=related-work>Two</p><section id=social-history>Three</section>"
            "<ul class=menu><li>Soup</ul><ul class=menu><li><a href=/>Home</a></ul><p>It's</p></article>")
    got = page_text(spark.createDataFrame([(1, "http://a.example", page, None)], PAGES)).first()
    assert got["text"] == "One Two Three Soup It's"


def test_page_text_leaves_out_what_always_stands_with_its_element(spark):
    """Nothing but the classes tells these boxes apart: no names, no article element, one box on some pages only."""
    def page(n):
        offer = "<div class=k7><p>Buy two, pay one</p></div>" if n % 3 else ""
        return (f"<html><body><div class=k1>The Daily Page</div><div class=k2><p>Start {n}</p>{offer}"
                f"<p>{'Seen before' if n % 2 else f'End {n}'}</p></div><div class=k3>Imprint</div></body></html>")
    rows = [(n, "http://a.example/x", page(n), None) for n in range(12)] + [(3, "http://a.example/x", page(3), None)] * 2
    got = page_text(spark.createDataFrame(rows, PAGES)).collect()
    assert sorted((r["row"]["page_id"], r["text"]) for r in got) == sorted(
        (n, f"Start {n} " + ("Seen before" if n % 2 else f"End {n}")) for n, *_ in rows)


def test_page_text_of_copies_is_not_all_template(spark):
    rows = [(n, "http://a.example/x", "<div>Same <b>story</b></div>", None) for n in range(6)]
    assert {r["text"] for r in page_text(spark.createDataFrame(rows, PAGES)).collect()} == {"Same story"}


def test_archives_round_trip(spark):
    long = "<p>same page é</p>" * 30
    rows = [(1, "http://a\r\nX: y", "short", None), (2, None, "short", None), (5, "u", long, None), (3, "u", long, None),
            (4, "u", None, None), (9, "u", long, None)] + [(20 + k, "u", f"<p>{k}</p>" * 50, None) for k in range(40)]
    path = archive_path(spark)
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), path)
    got = {r["id"]: r for r in read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    for n, _, html, _ in rows:
        payload = (html or "").encode()
        assert got[n]["payload_bytes"] == len(payload)
        assert got[n]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert got[n]["refers_to"] == (3 if n in (5, 9) else None)
        assert got[n]["payload"] == (None if n in (5, 9) else payload)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 16))
    rows = np.vstack([base, base[:80] + 0.2 * rng.standard_normal((80, 16)), base[:20]])
    data = [(i, [float(x) for x in v], "clash") for i, v in enumerate(rows)]
    odd = [(1000, None, None), (1001, [0.0] * 16, None), (1002, [float("nan")] * 16, None), (1003, [], None),
           (1004, [None] * 16, None), (1005, [float("inf")] * 16, None), (1006, [1.0], None)]
    return rows, spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, unit string").repartition(4)


def test_vector_links_match_all_pairs(vectors):
    rows, table = vectors
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = {r["vec_id"]: r for r in vector_near_duplicates(table, leaf_rows=32).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(1000, 1007))
    assert got[380]["component_id"] == 0 and not got[380]["kept"]


def test_top_k_matches_sorting(vectors):
    rows, table = vectors
    whole = np.floor(64 * rows)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_k(table, F.col("vec_id") % 20 == 0, k=7).collect()}
    for query in range(0, len(rows), 20):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(rows)), -scores)) if i != query][:7]
        assert [got[query, k + 1] for k in range(7)] == [(i, int(scores[i])) for i in order]


def test_top_k_scores_large_components_exactly(spark):
    rows = np.random.default_rng(5).integers(-4e8, 4e8, (60, 12))
    table = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    scores = rows @ rows.T
    for r in top_k(table, F.col("vec_id") < 30, k=5, scale=1).collect():
        order = [i for i in np.lexsort((np.arange(60), -scores[r["query_id"]])) if i != r["query_id"]]
        assert (r["vec_id"], r["score"]) == (order[r["rank"] - 1], scores[r["query_id"], r["vec_id"]])


def test_bounds_rule_out_most_rows_of_other_clusters():
    rng = np.random.default_rng(6)
    rows = np.round(40 * rng.standard_normal((24, 32))[rng.integers(0, 24, 6000)] + 3 * rng.standard_normal((6000, 32))).astype(int)
    ids = np.arange(6000)
    (query, found, score), computed = search_block(rows[::10], ids[::10], rows, ids, 5)
    assert computed < 0.3
    assert search_block(rows[::10], ids[::10], rows, ids, 5, resolutions=())[1] == 1
    for q in ids[::200]:
        every = rows @ rows[q]
        order = [i for i in np.lexsort((ids, -every)) if i != q][:5]
        assert found[query == q].tolist() == order and score[query == q].tolist() == every[order].tolist()


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_near_duplicates(none).count() == top_k(none, F.col("vec_id") > 0).count() == 0
    assert page_text(spark.createDataFrame([], PAGES)).count() == 0
