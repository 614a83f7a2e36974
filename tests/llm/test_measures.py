"""Token counts, probabilities, quality, personal data, shards and mixtures."""

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm_samples import by_id, fold, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm import ngram_lm
from starweave.llm.mixture import mix_sources, repeat_for_mix
from starweave.llm.ngram_lm import score_texts
from starweave.llm.pii import fit_field, pattern_spans, personal_data, stretches, training_sample
from starweave.llm.quality import keep_good, score_quality
from starweave.llm.shards import Span, assign_shards, fill, least_capacity, shard_table
from starweave.llm.token_counts import count_tokens


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_counts_equal_the_tokenizers(documents, texts, untidy, empty, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    found = by_id(count_tokens(documents, tokenizer_path, limit=100))
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert tuple(found[3 * i].values())[1:] == (len((text or "").encode()), n, n > 100), text
    assert count_tokens(untidy, tokenizer_path).count() == 9 and count_tokens(empty, tokenizer_path).count() == 0


def test_base_score_is_exact_and_the_model_uses_context(documents, texts, untidy, empty):
    found = by_id(score_texts(documents))
    tokens = [[*words(fold(t)), None] for t in texts]
    held = [zlib.crc32(str(3 * i).encode()) % 5 == 1 for i in range(len(texts))]
    seen = Counter(t for ts, h in zip(tokens, held, strict=True) if not h for t in ts)
    total = sum(seen.values())
    for i, ts in enumerate(tokens):
        row = found[3 * i]
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in ts)
        assert (row["held_out"], row["n_tokens"], row["n_known"]) == (held[i], len(ts), sum(seen[t] > 0 for t in ts))
        assert row["train_tokens"] == total and row["base_score"] == pytest.approx(base) and row["score"] <= 0
    unseen = [found[3 * i] for i in range(len(texts)) if held[i]]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert score_texts(untidy).count() == 9 and score_texts(empty).count() == 0


def test_score_uses_every_pair_however_the_filter_is_parted(documents, texts, monkeypatch):
    tokens = [[None, *words(fold(t)), None] for t in texts]
    learnt = [t for i, t in enumerate(tokens) if zlib.crc32(str(3 * i).encode()) % 5 != 1]
    seen, pairs = Counter(w for t in learnt for w in t[1:]), Counter(p for t in learnt for p in zip(t, t[1:]))
    total = sum(seen.values()) + 0.5 * (len(seen) + 1)
    rounded = lambda n: 1 << n.bit_length() >> 1

    def log_probability(before, word):
        alone = (seen[word] + 0.5) / total
        return math.log10(0.4 * min(rounded(pairs[before, word]) / seen[before], 1) + 0.6 * alone if seen[before] else alone)

    found = by_id(score_texts(documents))
    least = [sum(log_probability(*p) for p in zip(t, t[1:])) for t in tokens]
    assert all(found[3 * i]["score"] >= s - 1e-6 for i, s in enumerate(least))
    assert sum(r["score"] for r in found.values()) == pytest.approx(sum(least), rel=0.03)
    monkeypatch.setattr(ngram_lm, "PART_BYTES", 2000)
    parted = by_id(score_texts(documents))
    assert all(tuple(parted[i].values()) == pytest.approx(tuple(r.values())) for i, r in found.items())


def test_chances_of_all_short_texts_add_up_to_at_most_one(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(t) for n in range(8) for t in itertools.product(["of", "the"], repeat=n)]
    learnt = [" ".join(rng.choice(["of", "the"], rng.integers(0, 4))) for _ in range(60)]
    held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    rows = list(zip((i for i in range(10_000) if not held_out(i)), learnt)) + list(zip((i for i in range(10_000) if held_out(i)), texts))
    found = by_id(score_texts(spark.createDataFrame(rows, "doc_id long, text string")))
    assert 0.5 < sum(10 ** r["score"] for r in found.values() if r["held_out"]) <= 1


def test_score_is_the_same_with_few_common_words(documents, monkeypatch):
    found = by_id(score_texts(documents))
    monkeypatch.setattr(ngram_lm, "COMMON_WORDS", 8)
    joined = by_id(score_texts(documents))
    assert all(tuple(joined[i].values()) == pytest.approx(tuple(r.values())) for i, r in found.items())


def test_quality_separates_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(docs, labels)
    assert scored.count() == docs.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").select("score", "quality", "predicted").toPandas()
    good, bad = (rows.score[rows.quality == q].to_numpy() for q in (1, 0))
    assert np.mean(good[:, None] > bad[None, :]) > 0.98 and (rows.predicted == rows.quality).mean() > 0.95


def test_quality_with_untidy_rows(spark, untidy, empty):
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, quality int")
    assert score_quality(untidy, labels).where("score between 0 and 1").count() == 9
    assert score_quality(untidy, labels.limit(0)).count() == 9 and score_quality(empty, labels).count() == 0
    assert keep_good(untidy, labels).columns == untidy.columns


# Addresses and numbers below are made up for the test.
PRIVATE = "Write to a.b+c@mail.example.com, or x@y, or p@q.r@s.t. Hosts 10.0.0.1.2 and 999.1.1.1; card 4111-1111 1111 1111, not 4111111111111112. Call +1 (456) 555-2186."


def test_pattern_spans():
    found = [(k, PRIVATE[a:b]) for k, a, b in pattern_spans(PRIVATE)]
    assert found == [
        ("email", "a.b+c@mail.example.com"),
        ("email", "p@q.r"),
        ("ip", "10.0.0.1"),
        ("card", "4111-1111 1111 1111"),
        ("phone", "+1 (456) 555-2186"),
    ]
    assert pattern_spans("9" * 50_000 + "a" * 50_000 + "@") == []


def test_span_field_finds_broken_forms_and_leaves_other_numbers():
    examples = [("phone", f"+1 ({300 + i}) 555-{1000 + 7 * i}") for i in range(40)] + [("card", f"{4111111111111000 + i}") for i in range(40)]
    field = fit_field(examples, [f"v{i}.0" for i in range(20)] + [str(1990 + i) for i in range(30)] + [f"key=a{i}b77c{i}9" for i in range(20)])
    found = lambda text: [(k, text[a:b]) for s in stretches(text, []) for k, a, b in field.best(text, s)]
    assert found("call (456) 555-2186.") == [("phone", "(456) 555-2186")]
    assert found("In 2021 we shipped v3.0 with key=a1b77c19") == []


@pytest.mark.parametrize(
    "kind, value",
    [("email", "john @ example.com"), ("email", "john@ example.com"), ("ip", "10 . 20 . 0 . 7"), ("phone", "(456) 555 - 2186"), ("card", "4111.1111.1111.1112")],
)
def test_broken_forms_are_found_among_other_words(kind, value):
    # all values are made up for the test
    examples = [("phone", f"+1 ({300 + i}) 555-{1000 + 7 * i}") for i in range(40)] + [("card", f"{4111111111111000 + i}") for i in range(40)]
    examples += [("email", f"ann{i}@mail{i}.example.org") for i in range(40)] + [("ip", f"10.{i}.7.{2 * i}") for i in range(40)]
    field = fit_field(examples, [f"we sold {i} of them in {1990 + i}" for i in range(30)] + [f"see v{i}.0 for more" for i in range(20)])
    text = f"In 2021 they wrote to {value} and got 12 answers."
    assert [(k, text[a:b]) for s in stretches(text, pattern_spans(text)) for k, a, b in field.best(text, s)] == [(kind, value)]


def test_training_sample_has_rare_kinds(spark):
    # made-up texts: one address among very many numbers
    docs = spark.createDataFrame([(f"item {i} of lot {7 * i}",) for i in range(3000)] + [("ann@mail.example.org",)], "text string")
    sample = training_sample(docs)
    assert ("email", "ann@mail.example.org") in sample and len(sample) == 601


def test_training_sample_takes_every_match_and_all_of_long_stretches(spark):
    # made-up texts: a phone number after six addresses, and one long run of numbers
    crowded = " ".join(f"ann{i}@mail.example.org" for i in range(6)) + " or +1 (456) 555-2186"
    numbers = " ".join(f"{i}a" for i in range(100)) + " " + "7b" * 150
    sample = training_sample(spark.createDataFrame([(crowded,), (numbers,), (None,)], "text string"))
    assert ("phone", "+1 (456) 555-2186") in sample and sum(k == "email" for k, _ in sample) == 6
    pieces = [v for k, v in sample if not k]
    assert sorted("".join(pieces).replace(" ", "")) == sorted(numbers.replace(" ", ""))


def test_pattern_spans_equal_the_plain_patterns():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def fits(kind, value):
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    rng = np.random.default_rng(7)
    for letters in ("a.@-1", "0.125", "04 -.", "+1 ().-5", "a@.1+ é-0"):
        for _ in range(4000):
            text = "".join(rng.choice(list(letters), rng.integers(0, 40)))
            plain = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if fits(k, m.group())]
            assert pattern_spans(text) == plain, text


def test_personal_data(spark, documents, untidy, empty):
    docs = spark.createDataFrame([(1, "é " + PRIVATE), (2, None), (None, "x")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data(docs).collect()}
    spans = ",".join(f"{k}:{a + 2}:{b + 2}" for k, a, b in pattern_spans(PRIVATE))
    assert tuple(found[1])[1:6] == (2, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest())
    assert set(spans.split(",")) <= set(found[1].spans.split(","))
    assert tuple(found[2])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
    assert personal_data(untidy).count() == 9 and personal_data(empty).count() == 0


def smallest(sizes, shards):
    best = [0] + [math.inf] * len(sizes)
    for _ in range(shards):
        best = [min(max(best[j], sum(sizes[j:i])) for j in range(i + 1)) for i in range(len(sizes) + 1)]
    return best[-1]


def test_least_capacity():
    rng = np.random.default_rng(3)
    for _ in range(40):
        sizes = rng.integers(1, 30, rng.integers(1, 20)).tolist()
        spans = [Span(str(i), s, True) for i, s in enumerate(sizes)]
        capacity = least_capacity(spans, 4, False)
        assert capacity == smallest(sizes, 4) and len(fill(spans, capacity, False)) <= 4


@pytest.mark.parametrize("shards", [5, 16])
def test_shards_are_as_even_as_groups_allow(documents, texts, shards):
    rows = list(by_id(shard_table(documents, shards)).values())
    size, slots, shard_of = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"] // 3] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shard_of[text].add(r["shard"])
    assert all(len(s) == 1 for s in shard_of.values()) and max(size) < shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = Counter()
    for t in texts:
        groups[hashlib.md5((t or "").encode()).hexdigest()] += len((t or "").encode()) + 1
    assert max(size.values()) == smallest([groups[k] for k in sorted(groups)], shards)


def test_shards_beside_a_very_large_group_are_even(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "if(id < 1000, 'one text', concat('text ', id)) as text")
    sizes = sorted(r["sum(size)"] for r in shard_table(docs, 16).groupBy("shard").sum("size").collect())
    assert len(sizes) == 16 and sizes[-1] == 9000 and sizes[-2] < 1.2 * (sum(sizes) - 9000) / 15


def test_shards_with_untidy_rows(untidy, empty):
    assert sorted(r.slot for r in shard_table(untidy, 1).collect()) == list(range(9))
    assert shard_table(empty).count() == 0 and assign_shards(untidy).columns == untidy.columns


def test_mixture_meets_its_targets(documents, texts, untidy, empty):
    rows = list(by_id(mix_sources(documents, [3, 1, 2], 1.5)).values())
    source = lambda r: None if r["doc_id"] // 3 % 7 == 0 else f"s{r['doc_id'] // 3 % 5}"
    assert all(r["size"] == len(words(texts[r["doc_id"] // 3])) and r["taken"] <= 2 * r["size"] for r in rows)
    size, taken, largest = Counter(), Counter(), Counter()
    for r in rows:
        size[source(r)] += r["size"]
        taken[source(r)] += r["taken"]
        largest[source(r)] = max(largest[source(r)], r["size"])
    order = [*sorted(s for s in size if s), None]
    weight = {s: [3, 1, 2][i % 3] for i, s in enumerate(order)}
    target, open_ones, left = {}, set(order), 1.5 * sum(size.values())
    while open_ones:
        level = left / sum(weight[s] for s in open_ones)
        over = {s for s in open_ones if level * weight[s] > 2 * size[s]}
        for s in over or open_ones:
            target[s] = 2 * size[s] if over else level * weight[s]
        left -= sum(2 * size[s] for s in over)
        open_ones = open_ones - over if over else set()
    for r in rows:
        assert r["source_size"] == size[source(r)] and r["target"] == pytest.approx(target[source(r)])
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in order)
    again = mix_sources(documents.repartition(2), [3, 1, 2], 1.5).agg(F.sum(F.xxhash64("doc_id", "taken").cast("decimal(38,0)"))).first()
    assert again == mix_sources(documents, [3, 1, 2], 1.5).agg(F.sum(F.xxhash64("doc_id", "taken").cast("decimal(38,0)"))).first()
    repeats = repeat_for_mix(documents, [3, 1, 2], 1.5)
    assert repeats.columns == documents.columns
    counted = {r.doc_id: r["count"] for r in repeats.groupBy("doc_id").count().collect()}
    assert all(counted.get(r["doc_id"], 0) * r["size"] == r["taken"] for r in rows)
    assert mix_sources(untidy, [1], 1.5).count() == 9 and mix_sources(empty, [1], 1.5).count() == 0
