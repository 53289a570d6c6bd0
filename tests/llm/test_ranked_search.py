"""Ranked search against scores computed for every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from returnlens.llm import ranked_search
from returnlens.llm.ranked_search import ImpactList, best_documents, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in TERM.findall(text or "")]


def brute_force(docs, queries, top):
    sizes = [(i, Counter(plain_terms(text))) for i, text in docs]
    documents = sum(1 for _, c in sizes if c)
    length = sum(sum(c.values()) for _, c in sizes)
    holding = Counter(t for _, c in sizes for t in c)
    rows = set()
    for name, text in queries:
        scores = []
        for i, counts in sizes:
            m = 25 + (75 * sum(counts.values()) * documents) // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * ((10**9 * counts[t]) // (1000 * counts[t] + 8 * m)) for t in plain_terms(text) if counts[t])
            if score:
                scores.append((-score, i))
        rows |= {(name, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:top])}
    return rows


def made_up_table(seed, documents=400):
    """Texts made up for the test: skewed words, equal texts, odd ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Éa", "日本", "x-y", "A1"]
    text = lambda n: " ".join(words[min(int(rnd.expovariate(0.12)), 63)] for _ in range(n))
    docs = [(i, text(rnd.choice([1, 5, 30, 200]))) for i in range(documents)]
    docs += [(documents + k, docs[k % 7][1]) for k in range(40)] + [(9000, None), (9001, ""), (9002, " .,- \n"), (9003, "W1 w1 " * 5000)]
    queries = [(k, text(rnd.choice([1, 4, 40]))) for k in range(12)] + [(50, None), (51, "nowhere"), (52, "w1 w1 W1"), (53, "")]
    return docs, queries


@pytest.mark.parametrize("entries,query_bytes", [(4_000_000, 16_000_000), (500, 300)])
def test_search_equals_brute_force(spark, monkeypatch, entries, query_bytes):
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    docs, queries = made_up_table(3)
    expected = brute_force(docs, queries, 10)
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    items = spark.createDataFrame(queries, "item_id long, text string")
    found = search(frame, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == expected


def test_reading_stops_before_the_end_of_the_lists():
    rnd = np.random.default_rng(1)
    many = 20_000
    lists = []
    for _ in range(3):
        docs = np.sort(rnd.choice(many, many // 2, replace=False))
        lists.append((1, ImpactList.of(docs, (1e6 / rnd.permutation(np.arange(1, len(docs) + 1))).astype(np.int64))))
    whole = np.zeros(many, np.int64)
    for _, x in lists:
        whole[x.docs] += x.impacts
    found, scores = best_documents(lists, many, 10)
    assert sorted(scores)[-10:] == sorted(whole)[-10:]
    assert (whole[found] == scores).all()
    # Impacts that fall fast let the search stop after a small part of the documents.
    read = []
    original = np.unique
    np.unique = lambda x, **k: read.append(len(x)) or original(x, **k)
    try:
        best_documents(lists, many, 10)
    finally:
        np.unique = original
    assert sum(read) < many / 10


def test_terms():
    assert terms_of("Ab-c É'É\x00日 1_2") == ["ab".encode(), b"c", "É".encode(), "É".encode(), "日".encode(), b"1", b"2"]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1), (1, "a", "y", 2), (None, "a", "z", 3)], "doc_id long, text string, id string, rank int")
    items = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    rows = search(docs, items).collect()
    assert len([r for r in rows if r.item_id == 1]) == 6 and len([r for r in rows if r.item_id is None]) == 1
