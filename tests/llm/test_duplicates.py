"""Exact and near duplicates against brute force."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from returnlens.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from returnlens.llm.ngram_join import drop_near_duplicates, near_duplicates


def made_up_texts(seed: int, edits: bool) -> list[str | None]:
    """Texts made up for the test: random words, copies, odd and very long ones."""
    rnd = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Éa", "ß", "x y"]
    base = [" ".join(rnd.choices(words, k=rnd.choice([1, 3, 4, 40, 90, 200]))) for _ in range(40)]
    base += [None, "", " \n\t ", None, "one", "ONE", "a\nb\n", "a\nb", "long words " * 9000, "\n".join(base[:30])]
    texts = list(base)
    for text in base[:40]:
        for _ in range(rnd.choice([0, 1, 6])):
            parts = text.split(" ")
            for _ in range(rnd.choice([0, 1, 2, 5]) if edits else 0):
                parts[rnd.randrange(len(parts))] = rnd.choice(words)
            texts.append(" ".join(parts))
    passage = " ".join(rnd.choices(words, k=60))
    texts += [passage + " " + " ".join(rnd.choices(words, k=60)) for _ in range(25)]
    rnd.shuffle(texts)
    return texts


def brute_force_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        span = min(size, len(words))
        sets[i] = {tuple(words[k:k + span]) for k in range(len(words) - span + 1)} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((root(a), root(b)))
                    parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_exact_duplicates_equal_brute_force(spark):
    rows = list(enumerate(made_up_texts(1, edits=False)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    for fingerprint in (F.xxhash64, lambda c: F.length(c).cast("long") % 3):
        found = {r.doc_id: r for r in exact_duplicates(docs, fingerprint=fingerprint).collect()}
        assert len(found) == len(rows)
        for text, ids in groups.items():
            for i in ids:
                assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(ids), len(ids), i == max(ids))
                assert found[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates_with_repeated_and_null_ids(spark):
    rows = [(1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, "b", "x"), (None, "b", "x"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row_key string")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "b"), (1, "a"), (2, "")]
    assert exact_duplicates(docs).filter("kept").count() == 3
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    for seed, size, percent in ((2, 4, 85), (3, 5, 80), (4, 2, 60)):
        rows = list(enumerate(made_up_texts(seed, edits=True)))
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size=size, percent=percent).collect()}
        expected = brute_force_components(rows, size, percent)
        assert found == expected
        assert max(Counter(c for _, c in expected.values()).values()) > 3


def test_near_duplicates_of_blocks_in_parts(spark, monkeypatch):
    rows = list(enumerate(made_up_texts(5, edits=True)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    monkeypatch.setattr("returnlens.llm.ngram_join.BLOCK_NGRAMS", 150)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size=4, percent=85).collect()}
    assert found == brute_force_components(rows, 4, 85)


def test_one_near_duplicate_of_a_group_stays(spark):
    words = " ".join(f"word{i}" for i in range(60))
    rows = [(7, words, 1), (7, words + " more", 2), (None, words, 3), (8, None, 4), (9, "", 5), (9, "other", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(r.component_id for r in kept.collect())
    assert len(found) == 4 and found[1:] == [4, 5, 6]
    assert near_duplicates(docs.limit(0)).count() == 0
