"""Archives, ranked search and whitening against plain reference versions."""

import base64
import gzip
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from llm_samples import fold
from pyspark.sql import functions as F

from starweave.llm import ranked_search, web_archive, whitening
from starweave.llm.ranked_search import search_documents
from starweave.llm.web_archive import CaptureIndex, archive_pages, capture_key, read_records, write_archives
from starweave.llm.whitening import whiten
from starweave.llm.words import FOLDED, word_blocks

PAGES = "page_id long, url string, html string, record_type int, key string"


@pytest.fixture(scope="module")
def pages(spark):
    html = ["<p>a</p>", "<p>é\r\n\r\nb</p>", None, "", "x" * 300_000]
    urls = ["http://b.example.org/x", "https://B.example.org:443/x#top", "http://a.example.com", None, "no host\n", "http://u:p@c.example.org/?q=1 2", "http://a.example.com/" + "y" * 300]
    rows = [(3 * i, urls[i % 7] if i % 2 else f"http://s{i % 9}.example.net/{i}", html[i % 5] if i % 3 else f"<b>{i}</b>", 1, "k") for i in range(200)]
    return spark.createDataFrame(rows, PAGES).repartition(4)


def test_capture_keys():
    assert capture_key("https://u@www.Example.org:443/a?b#c") == "org,example,www)/a?b"
    assert capture_key("http://example.org:8080") == "org,example:8080)/"
    assert [capture_key(u) for u in (None, "", "a b")] == ["", "", "a%20b"]


@pytest.mark.parametrize("in_block", [3, 3000])
def test_archived_pages(pages, monkeypatch, in_block):
    monkeypatch.setattr(web_archive, "CAPTURES_IN_BLOCK", in_block)
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for i in sorted(rows):
        first.setdefault(rows[i], i)
    found = archive_pages(pages).collect()
    assert len(found) == len(rows)
    for r in found:
        html = rows[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if first[html] == r.page_id else ("revisit", first[html]))


def test_lookup_reads_the_captures_of_a_url(spark, pages):
    captures = write_archives(pages, revisit_bytes=1)
    wanted = spark.createDataFrame([("http://B.example.org/x",), ("http://b.example.org/x#y",), ("http://nowhere.example.org/",)], "url string")
    found = {int(r.record_id): r.payload for r in read_records(CaptureIndex.build(captures).find(wanted)).collect()}
    rows = {r.page_id: r for r in pages.collect()}
    assert set(found) == {i for i, r in rows.items() if capture_key(r.url) == "org,example,b)/x"}
    assert all(p is None or p.decode() == (rows[i].html or "") for i, p in found.items())
    # an archive is a plain sequence of records for any other tool
    file = captures.first().file
    with gzip.open(file.removeprefix("file:")) as archive:
        assert archive.read().startswith(b"WARC/1.1\r\n")


def test_pages_with_untidy_rows(spark, pages):
    odd = spark.createDataFrame([(1, "u", "a", 0, ""), (1, "u", "a", 0, ""), (None, None, "a", 0, ""), (None, None, "b", 0, "")], PAGES)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in archive_pages(odd).collect()) == [(0, "response", 0), (0, "revisit", 1), (1, "response", 0), (1, "response", 0)]
    assert archive_pages(pages.limit(0)).count() == 0


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", fold(text))


def ranking(documents, items, most=10):
    """Every document scored for every item."""
    docs = [(i, Counter(terms(t))) for i, t in documents]
    count, words = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    found = set()
    for item, text in items:
        scores = []
        for i, held in docs:
            relative = 25 + 75 * sum(held.values()) * count // words
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 8 * relative)) for t in terms(text) if t in held)
            scores += [(-score, i)] if score > 0 else []
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return found


@pytest.mark.parametrize("at_once", [200, 1 << 19])
def test_search_finds_the_best_documents(spark, documents, texts, monkeypatch, at_once):
    monkeypatch.setattr(ranked_search, "POSTINGS_AT_ONCE", at_once)
    items = [(i, t) for i, t in enumerate([texts[9], texts[30], "OF the and, and w1-w2", "nothing_here zz9", "", None, "w7", texts[7], "x"])]
    found = search_documents(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == ranking([(3 * i, t) for i, t in enumerate(texts)], items)


def test_search_in_lots_and_with_untidy_rows(spark, documents, texts, untidy, empty, monkeypatch):
    items = spark.createDataFrame([("a", texts[9]), ("b", texts[30]), (None, "w3 of")], "item_id string, text string")
    whole = {tuple(r) for r in search_documents(documents, items).collect()}
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    assert {tuple(r) for r in search_documents(documents, items).collect()} == whole
    one = spark.createDataFrame([(1, "v3 words")], "item_id long, text string")
    found = search_documents(untidy, one).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, 1), (2, 1), (3, 1), (4, None), (5, 2)]
    assert search_documents(empty, one).count() == 0 and search_documents(untidy, one.limit(0)).count() == 0


def test_long_words_with_equal_polynomial_hashes_differ():
    import pyarrow as pa

    word = "a"
    for _ in range(12):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    (block,) = word_blocks(pa.array([f"{word} {other} {word.upper()}"]), FOLDED)
    assert block.hashes[0] != block.hashes[1] and block.hashes[0] == block.hashes[2]


def whitened(rows, components):
    x = np.floor(64 * np.array(rows, float))
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:components]
    return (x - x.mean(0)) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum(), ((len(x) * x - x.sum(0)) ** 2).sum(1)


def test_whitening(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(300, 12)) * np.arange(1, 13) + 7).tolist()
    odd = [None, [], rows[0][:5], [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11, [1e300] * 12]
    table = spark.createDataFrame([(i, r, 1) for i, r in enumerate(rows + odd)], "vec_id long, embedding array<double>, n int").repartition(3)
    found = whiten(table, components=5).orderBy("vec_id", "component").toPandas()
    expected, explained, deviation = whitened(rows, 5)
    assert len(found) == 1500 and found.identity_error.max() < 1e-9 and set(found.n) == {300}
    coordinates = found.whitened.to_numpy().reshape(-1, 5)
    assert np.abs(coordinates * np.sign(coordinates[0]) - expected * np.sign(expected[0])).max() < 1e-9
    assert np.allclose(found.explained[:5], explained, rtol=1e-12) and (found.deviation[::5] == deviation).all()


def test_whitening_without_variance_and_with_equal_variances(spark):
    corners = [[float(a), float(b), 3.0] for a in (0, 1) for b in (0, 1)]
    found = whiten(spark.createDataFrame([(None, c) for c in corners], "vec_id string, embedding array<float>")).toPandas()
    assert len(found) == 12 and found.whitened.notna().sum() == 8 and found.identity_error.max() < 1e-12
    assert np.allclose(found.whitened.dropna().abs().pow(2).sum(), 8)
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>"))
    assert same.where("whitened is null and explained = 0 and deviation = 0").count() == 6
    assert whiten(spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")).count() == 0


def test_exact_products_of_large_entries():
    x = np.random.default_rng(1).integers(-(1 << 61), 1 << 61, (50, 4))
    total = sum(p.astype(object) << e for e, p in whitening.exact_products(x))
    assert (total == x.astype(object).T @ x.astype(object)).all()


def test_polynomial_of_a_known_matrix(spark):
    assert whitening.characteristic_polynomial(spark, [[2, 1, 0], [1, 2, 0], [0, 0, 3]]) == [-9, 15, -7, 1]
    assert [(r / 2**64, n) for r, n in whitening.greatest_roots([-9, 15, -7, 1], 3)] == [(3, 2), (1, 1)]
