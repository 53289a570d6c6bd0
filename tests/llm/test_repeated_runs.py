"""Periodic runs against a search of all periods, and the text without repeats."""

import random

import numpy as np

from returnlens.llm.repeated_runs import find_runs, periodic_runs


def brute_force(words):
    """All (start, end, period): stretches of equal words ``period`` apart that have no smaller period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - period:
            start = i
            while i < len(words) - period and words[i] == words[i + period]:
                i += 1
            end = i + period
            smaller = any(words[start:end - p] == words[start + p:end] for p in range(1, period))
            if i > start and end - start >= max(6, 4 * period) and not smaller:
                found.append((start, end, period))
            i = max(i, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(rnd):
    words = []
    for _ in range(rnd.randint(0, 6)):
        part = [rnd.randrange(rnd.choice([1, 2, 3, 9])) for _ in range(rnd.randint(1, 12))]
        words += (part * rnd.randint(1, 8))[:rnd.randint(1, 90)]
    return words


def test_runs_of_several_texts_equal_brute_force():
    rnd = random.Random(1)
    for _ in range(400):
        texts = [made_up_words(rnd) for _ in range(rnd.choice([1, 3, 8]))]
        texts += texts[:rnd.randrange(3)]
        sizes = [len(t) for t in texts]
        firsts = np.cumsum([0, *sizes])
        expected = [(k, s + firsts[k], e + firsts[k], p) for k, t in enumerate(texts) for s, e, p in brute_force(t)]
        found = find_runs(np.array([w for t in texts for w in t], np.int64), np.repeat(np.arange(len(texts)), sizes))
        assert [tuple(r) for r in found.tolist()] == expected


def test_rows_and_collapsed_text(spark):
    rows = [(1, "x " + "a b " * 4 + "a\nz"), (2, None), (3, ""), (4, "one"), (5, "a " * 100_000), (6, "a a a a a"),
            (1, "b " * 6 + "c " * 6), (None, "é é é é é é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.collapsed) for r in periodic_runs(docs).collect()}
    assert found == {(1, 1, 1, 9, 2, 4500, "x a b z"), (2, 0, None, None, None, None, ""), (3, 0, None, None, None, None, ""),
                     (4, 0, None, None, None, None, "one"), (5, 1, 0, 100_000, 1, 100_000_000, "a"), (6, 0, None, None, None, None, "a a a a a"),
                     (1, 2, 0, 6, 1, 6000, "b c"), (None, 1, 0, 6, 1, 6000, "é")}
    assert periodic_runs(docs.limit(0)).count() == 0
