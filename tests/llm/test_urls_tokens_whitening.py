"""Url filter, token alignment and whitening against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riboframe.llm.queries import embedding_whitening, page_url_verdicts
from riboframe.llm.token_alignment import align_tokens
from riboframe.llm.url_filter import judge_urls, page_links
from riboframe.llm.whitening import Spectrum, fit_whitening, identity_error, whiten

RULES = [("bad.example", "/", "block"), ("good.bad.example", "/", "allow"), ("bad.example", "/ok/", "allow"),
         ("example", "/private/", "block"), ("same.example", "/", "block"), ("same.example", "/", "allow"), (None, "/", "block")]


def verdicts(spark, urls, links):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, n, "x") for n, u in enumerate(urls)], "url string, host long, rule string")
    links = spark.createDataFrame(links, "source string, target string")
    rows = judge_urls(pages, rules, links).orderBy("row.host").collect()
    return [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows]


def test_longest_rule_wins_and_covers_subdomains(spark):
    urls = ["http://BAD.example/x?y#z", "https://www.bad.example/ok/1", "http://a.good.bad.example/private/", "http://notbad.example/",
            "http://bad.example", None, "no address", "http://same.example/", "://bad.example/a\nb", "http://bad.example/x?y#z"]
    assert verdicts(spark, urls, []) == [
        ("bad.example", "/x", "bad.example/", "block"), ("www.bad.example", "/ok/1", "bad.example/ok/", "allow"),
        ("a.good.bad.example", "/private/", "good.bad.example/", "allow"), ("notbad.example", "/", None, "allow"),
        ("bad.example", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("same.example", "/", "same.example/", "allow"), ("bad.example", "/a\nb", "bad.example/", "block"),
        ("bad.example", "/x", "bad.example/", "block")]


def test_decisions_reach_all_aliases_and_allow_has_precedence(spark):
    chain = [f"http://m{n}.test/" for n in range(9)]
    links = [(a, b) for a, b in zip(chain, chain[1:])] + [
        (chain[-1], "https://bad.example/page"), ("http://x.test/1", "http://bad.example/1"), ("http://y.test/?q", "http://x.test/1#top"),
        ("http://y.test/?q", "http://bad.example/ok/1"), (None, "http://bad.example/"), ("http://z.test/", None), ("http://z.test/", "http://z.test/#a")]
    urls = [*chain, "http://x.test/1", "https://y.test/?q", "http://y.test/?other", "http://z.test/", "http://bad.example/1", "https://m0.test/#end"]
    got = [v[3] for v in verdicts(spark, urls, links)]
    assert got == ["block"] * 9 + ["allow", "allow", "allow", "allow", "block", "block"]


def test_links_are_read_from_markup(spark):
    html = {
        "http://a.test/x/y?q": "<LINK title='a>b' REL=canonical href=/z?a=1&amp;b=2 >",
        "http://b.test": '<link href="c" rel="alternate canonical"><!-- <link rel=canonical href="http://comment.test/"> -->',
        "https://c.test/d/": "<meta http-equiv='Refresh' content='0; URL=\"//e.test/\"'>" + " " * 100_000,
        "http://d.test/": "<link rel=stylesheet href=canonical.css><meta name=refresh content='0;url=http://no.test/'>canonical",
        "http://e.test/": None, "http://f.test/": ""}
    got = page_links(spark.createDataFrame(list(html.items()), "url string, html string")).collect()
    assert {tuple(r) for r in got} == {("http://a.test/x/y?q", "http://a.test/z?a=1&b=2"), ("http://b.test", "http://b.test/c"),
                                       ("https://c.test/d/", "https://e.test/")}


def test_declared_aliases_decide_the_page_query(spark, tmp_path):
    rows = [(1, "http://shop.example.org/en/1", "<link rel=canonical href='http://shop.example.net/de/1'>"),
            (2, "http://shop.example.org/en/2", "canonical"), (3, "http://shop.example.net/en/3", None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in page_url_verdicts(spark, str(tmp_path)).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: ("example.net/en/", "allow")}


TEXTS = [None, "", "a", "The same words. The same words.", "letter ▁ of the vocabulary", "  two  spaces\n\n\tand tabs ", "日本語のテキスト 🎉🎉",
         "<|endoftext|> <s> <0x0A> are plain text", "a\x00b", "=" * 5000, "The same words. The same words.", "ab " * 40_000, " "]


@pytest.fixture(scope="module")
def models():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def groups_by_hand(text, byte_model, piece_model):
    """Cut both token lists wherever both end, token by token."""
    if not text:
        return []
    found = byte_model.encode(" " + text, add_special_tokens=False)
    letters = {c: b for b, c in zip([*range(33, 127), *range(161, 173), *range(174, 256)],
                                    map(chr, [*range(33, 127), *range(161, 173), *range(174, 256)]))}
    letters |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(found.ids, found.tokens)]
    b = [(i, bytes([int(piece_model.id_to_piece(i)[3:5], 16)]) if piece_model.is_byte(i)
          else piece_model.id_to_piece(i).replace("▁", " ").encode()) for i in piece_model.encode(text)]
    if b"".join(t for _, t in b) != (" " + text).encode():
        return []
    groups, ids_a, ids_b, at_a, at_b = [], [], [], 0, 0
    while a or b:
        if at_a <= at_b:
            token, data = a.pop(0)
            ids_a.append(token)
            at_a += len(data)
        else:
            token, data = b.pop(0)
            ids_b.append(token)
            at_b += len(data)
        if at_a == at_b:
            groups.append((ids_a, ids_b))
            ids_a, ids_b = [], []
    return groups


def test_alignment_equals_brute_force(spark, models):
    byte_model, piece_model = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    byte_model.encode_special_tokens = True
    groups = [groups_by_hand(t, byte_model, piece_model) for t in TEXTS]
    links = [Counter((a, b) for left, right in found for a in left for b in right) for found in groups]
    counts = Counter(pair for found in links for pair in found)
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = []
    for n, (found, linked) in enumerate(zip(groups, links)):
        digest = hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found).encode()).hexdigest()
        expected.append((n, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), linked.total(),
                         sum(k for p, k in linked.items() if counts[p] == highest[p[0]]), sum(k * counts[p] for p, k in linked.items()),
                         digest if found else ""))
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "n_a long, text string, block string").repartition(3)
    got = align_tokens(docs, *models).select("row.n_a", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert sorted(tuple(r) for r in got.collect()) == expected
    assert align_tokens(docs.limit(0), *models).count() == 0


def test_rank_one_updates_keep_the_spectrum():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(300, 7)) * [1, 5, 5, 0, 100, 2, 2])
    rows = np.vstack([rows, rows[:40], np.zeros((3, 7)), np.eye(7), np.eye(7)])
    left, right = Spectrum.empty(7), Spectrum.empty(7)
    for n, row in enumerate(rows):
        (left if n % 3 else right).add(row)
    both = left.merge(right)
    assert np.allclose(both.vectors @ np.diag(both.values) @ both.vectors.T, rows.T @ rows, atol=1e-8)
    assert np.allclose(both.vectors.T @ both.vectors, np.eye(7), atol=1e-12)


def test_whitening_equals_a_direct_decomposition(spark):
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(400, 6)) * [9, 3, 1, 0, 30, 2]).astype(int) + 1_000_000
    rows[:, 5] = rows[:, 0] + rows[:, 1]
    rows[10:20] = rows[0]
    table = spark.createDataFrame([(int(n), r.tolist()) for n, r in enumerate(rows)], "id long, vector array<long>").repartition(20)
    fit = fit_whitening(table, 32)
    centred = rows - rows.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(rows))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert fit.n == 400 and (fit.sums == rows.sum(0)).all() and np.allclose(fit.values, values, rtol=1e-12)
    got = np.array([r["whitened"] for r in whiten(table, fit).orderBy("id").collect()])
    expected = centred @ vectors / np.sqrt(values)
    signs = np.sign((got * expected).sum(0))
    assert np.allclose(got * signs, expected, atol=1e-9) and identity_error(table, fit) < 1e-9


def test_whitening_query_skips_incomplete_vectors(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    good = [(n, [n / 7, (n * n % 11) / 3], 0) for n in range(30)]
    odd = [(50, None, 1), (51, [None, 1.0], 1), (52, [nan, 1.0], 1), (53, [1.0, -inf], 1), (3, [3 / 7, 3.0], None)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(good + odd, schema).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = embedding_whitening(spark, str(tmp_path)).collect()
    steps = np.floor(np.array([v for _, v, _ in [*good, odd[-1]]], np.float32).astype(float) * 64).astype(int)
    scatter = ((len(steps) * steps - steps.sum(0)) ** 2).sum(1)
    assert sorted((r["vec_id"], r["component"], r["deviation"]) for r in rows) == sorted(
        (v, k, s) for (v, *_), s in zip([*good, odd[-1]], scatter.tolist()) for k in (1, 2))
    assert {r["n"] for r in rows} == {31} and max(r["identity_error"] for r in rows) < 1e-9
    assert abs(sum({r["component"]: r["explained"] for r in rows}.values()) - 1) < 1e-12
    for name, kept in (("none", F.col("vec_id") == 50), ("one", F.col("vec_id") == 1)):
        spark.createDataFrame(good + odd, schema).where(kept).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert embedding_whitening(spark, f"{tmp_path}/{name}").count() == 0
