"""Near and exact copies, repeated passages and benchmark passages, against brute force."""

import hashlib
import re

import numpy as np
import pytest
from llm_samples import by_id, fold, words

from starweave.llm import exact_dedup
from starweave.llm.common import broadcast_if_small
from starweave.llm.components import connected_components
from starweave.llm.decontaminate import contamination, decontaminate
from starweave.llm.exact_dedup import exact_duplicates, group_contents
from starweave.llm.jaccard_join import Similarity, keep_one_of_similar, similar_documents, sketch
from starweave.llm.repeats import remove_repeats


def shingles(text, k):
    w = words(fold(text))
    return {tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set()


def linked(sets, share, whole):
    """Least index reachable from each set, by comparing all pairs."""
    low = list(range(len(sets)))

    def root(i):
        while low[i] != i:
            i = low[i]
        return i

    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and whole * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                low[b] = a
    return [root(i) for i in range(len(sets))]


@pytest.mark.parametrize(("k", "share"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents_finds_every_link(documents, texts, k, share):
    found = by_id(similar_documents(documents, Similarity(k, share)))
    sets = [shingles(t, k) for t in texts]
    roots = linked(sets, share, 100)
    assert len(set(roots)) < len(roots) - 30
    for i, (s, r) in enumerate(zip(sets, roots, strict=True)):
        assert (found[3 * i]["n_shingles"], found[3 * i]["component_id"]) == (len(s), 3 * r)


def test_similar_documents_links_chains_and_large_groups(spark):
    """Copies that differ more and more: the ends are unlike but linked through the middle."""
    base = [f"a{i}" for i in range(300)]
    rows = [(i, " ".join([*(f"b{j}" for j in range(i)), *base[i:]])) for i in range(0, 200)]
    rows += [(1000 + i, " ".join(["the licence text says so"] * 2 + [f"c{i}x{j}" for j in range(12)])) for i in range(200)]
    found = by_id(similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), Similarity(5, 80)))
    assert {found[i]["component_id"] for i in range(200)} == {0}
    assert all(found[1000 + i]["component_id"] == 1000 + i for i in range(200))


def test_similar_documents_with_untidy_rows(untidy, empty):
    rows = similar_documents(untidy, Similarity(4, 85)).collect()
    assert len(rows) == 9
    assert all(r.component_id is None for r in rows if r.doc_id is None)
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    assert similar_documents(empty).count() == 0
    kept = keep_one_of_similar(untidy, Similarity(4, 85))
    assert kept.columns == untidy.columns
    assert kept.where("doc_id = 2").count() == 0 and kept.where("doc_id is null").count() == 3


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 5), (5, 7), (3, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, 7: 5}


def test_exact_duplicates(documents, texts):
    found = by_id(exact_duplicates(documents))
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(3 * i)
    for text, ids in groups.items():
        for i in ids:
            want = {"doc_id": i, "keep_id": max(ids), "group_size": len(ids), "kept": i == max(ids)}
            assert found[i] == {**want, "text_sha256": hashlib.sha256(text.encode()).hexdigest()}


def test_exact_duplicates_with_untidy_rows(untidy, empty):
    rows = exact_duplicates(untidy).collect()
    assert len(rows) == 9 and exact_duplicates(empty).count() == 0
    assert {(r.keep_id, r.group_size) for r in rows if r.doc_id == 1} == {(1, 3), (1, 1)}
    assert [r.kept for r in rows if r.doc_id is None] == [False] * 3


def test_contents_are_grouped_through_spill_files(monkeypatch):
    """With equal hashes only the contents tell texts apart."""
    entries = [(i % 40 * 0x9E3779B97F4A7C1 % 2**63 if i % 3 else 5, f"text {i % 40}", i, 1) for i in range(400)]
    whole = sorted(group_contents(entries, limit=1 << 30))
    assert sorted(group_contents(entries, limit=300)) == whole
    assert len({(h, t) for h, t, _, _ in entries}) == len(whole) and sum(n for *_, n in whole) == 400
    monkeypatch.setattr(exact_dedup, "FAN_OUT_BITS", 1)
    assert sorted(group_contents(entries, limit=300)) == whole


def repeated(texts, size):
    seen, out = set(), []
    for text in texts:
        w = words(text)
        gone = set()
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("size", [20, 7])
def test_remove_repeats(documents, texts, size):
    found = by_id(remove_repeats(documents, size))
    want = repeated(texts, size)
    assert sum(n > 0 for _, n, _ in want) > 30
    assert [tuple(found[3 * i].values())[1:] for i in range(len(texts))] == want


def test_few_rows_with_long_lists_are_not_broadcast(spark):
    lists = lambda n: spark.range(200).selectExpr("id", f"sequence(1, {n}) as places")
    short, long = lists(10), lists(100_000)
    assert broadcast_if_small(short, ints="places") is not short
    assert broadcast_if_small(long, ints="places") is long


def test_remove_repeats_with_untidy_rows(untidy, empty):
    rows = remove_repeats(untidy, 20).collect()
    assert sorted(r.n_removed for r in rows) == [0, 0, 0, 0, 0, 0, 60, 60, 60]
    assert remove_repeats(empty).count() == 0


def passages(text, items, size):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    w, hit, found = split(text), set(), set()
    for name, item in items:
        v = split(item)
        k = min(size, len(v))
        windows = {tuple(v[i : i + k]) for i in range(len(v) - k + 1)} if v else set()
        for i in range(len(w) - k + 1):
            if tuple(w[i : i + k]) in windows:
                hit.update(range(i, i + k))
                found.add(name)
    return len(w), len(hit), found


@pytest.mark.parametrize("size", [13, 3])
def test_contamination(spark, documents, texts, size):
    items = [(1, texts[70][40:400]), (2, "of the"), (3, texts[9]), (30, texts[9]), (4, None), (5, "..."), (6, texts[90][300:700]), (7, "the licence")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(contamination(documents, benchmark, size))
    hits = 0
    for i, text in enumerate(texts):
        n, hit, names = passages(text, items, size)
        hits += hit > 0
        listed = hashlib.sha256(",".join(sorted(map(str, names))).encode()).hexdigest()
        assert tuple(found[3 * i].values())[1:] == (n, hit, len(names), listed, hit > 0 and 20 * hit >= n)
    assert hits > 20


def test_decontaminate_drops_documents_and_cuts_passages(spark, documents, empty):
    item = " ".join(f"item{i}" for i in range(15))
    benchmark = spark.createDataFrame([("a", item)], "item_id string, text string")
    rows = [(1, item.upper() + " and more"), (2, "Before. " + item + "! After " + "word " * 400), (3, "clean"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "text_passages")
    kept = {r[0]: r[1] for r in decontaminate(docs, benchmark).collect()}
    assert kept == {2: "Before. ! After " + "word " * 400, 3: "clean", 4: None}
    assert decontaminate(documents, benchmark.limit(0)).count() == documents.count()
    assert decontaminate(empty, benchmark).columns == empty.columns


def test_sketches_never_show_more_differences_than_there_are():
    rng = np.random.default_rng(4)
    for n in (0, 1, 30, 900):
        both, a, b = (rng.integers(0, 1 << 63, k).astype(np.uint64) * np.uint64(2) for k in (100, n, 2 * n))
        unequal = sum(int(x ^ y).bit_count() for x, y in zip(*[sketch(np.concatenate([both, c])).view(np.uint64) for c in (a, b)]))
        assert unequal <= 3 * n and (n != 30 or unequal > 50)
