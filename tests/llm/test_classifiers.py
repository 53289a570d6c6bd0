"""Held-out accuracy of the learned classifiers on the small tables, and their behaviour on odd rows."""

import os
import random
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from returnlens.llm import jobs
from returnlens.llm.language import LanguageModel, fit_languages, forward_backward, label_languages, word_groups
from returnlens.llm.quality import content_features, drop_low_quality, fit_quality, score_quality
from returnlens.sources.tables import Tables


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    scores, lengths, moves = draw.normal(size=(9, 3)), np.array([4, 1, 4]), draw.normal(size=(3, 3))
    chances, pairs = forward_backward(scores, lengths, moves)
    expected, moved, start = np.zeros((9, 3)), np.zeros((3, 3)), 0
    for n in lengths:
        total, part, steps = 0.0, np.zeros((n, 3)), np.zeros((3, 3))
        for path in np.ndindex(*[3] * n):
            weight = np.exp(sum(scores[start + i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            part[range(n), path] += weight
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight
        expected[start:start + n], moved, start = part / total, moved + steps / total, start + n
    assert np.allclose(chances, expected)
    assert np.allclose(pairs, moved)
    assert np.array_equal(forward_backward(scores, lengths, moves, count_moves=False)[0], chances)


def test_texts_of_similar_length_go_together():
    texts = ["a b", "c " * 9, None, "", "d e", "12 !?", "F " * 8, "g h"]
    groups = list(word_groups(texts, most=8))
    assert groups == [([0, 4, 7], [["a", "b"], ["d", "e"], ["g", "h"]]), ([6], [["f"] * 8]), ([1], [["c"] * 9])]
    assert not list(word_groups([])) and not list(word_groups([None, "", "7"]))


def test_held_out_languages(spark, sf001):
    truth = {r.doc_id: r.lang for r in Tables(spark, sf001)["documents"].select("doc_id", "lang").collect()}
    found = jobs.document_languages(spark, sf001).collect()
    assert len(found) == len(truth)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    right = [r.lang_pred == truth[r.doc_id] for r in found if r.held_out]
    assert sum(right) / len(right) > 0.97


def test_languages_of_odd_rows(spark):
    # Word lists made up for the test.
    rows = [(i, t, g, 1) for i in range(30) for t, g in ((f"the thing that {i}", "en"), (f"der schnee und {i}", "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = fit_languages(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (None, "THE THING"), (5, "und der " * 50_000), (5, "the")],
                                "doc_id long, text string")
    found = [(r.doc_id, r.lang_pred) for r in label_languages(odd, model).collect()]
    assert sorted(found, key=str) == sorted([(1, "und"), (2, "und"), (3, "und"), (None, "en"), (5, "de"), (5, "en")], key=str)
    assert isinstance(model, LanguageModel) and fit_languages(docs.limit(0)) is None
    assert {r.lang_pred for r in label_languages(odd, None).collect()} == {"und"}
    assert label_languages(docs.limit(0), model).count() == 0


def test_held_out_quality(spark, sf001):
    tables = Tables(spark, sf001)
    labels = tables["labels"].selectExpr("doc_id", "quality as good")
    models = fit_quality(tables["documents"], labels.filter("doc_id % 3 != 1"))
    scores = score_quality(tables["documents"], models).join(labels.filter("doc_id % 3 = 1"), "doc_id").collect()
    good, bad = ([r.score >= 0.5 for r in scores if r.good == k] for k in (1, 0))
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.25


def test_views_teach_each_other(spark):
    # Words and sources made up for the test. Only the page tells about texts in new words, and only those
    # texts, once labelled, teach the words that decide for pages of an unknown source.
    rnd = random.Random(5)
    text = lambda kind, part: " ".join(rnd.choice([f"{kind}{part}{k}" for k in range(8)]) for _ in range(40))
    rows = [(f"{kind} site", text(kind, "old"), good) for kind, good in (("fine", 1), ("poor", 0)) for _ in range(60)]
    rows += [(f"{kind} site", text(kind, "new"), None) for kind in ("fine", "poor") for _ in range(200)]
    rows += [(f"other {k}", text(kind, "new"), None) for kind in ("fine", "poor") for k in range(30)]
    docs = spark.createDataFrame([(i, t, s, "en") for i, (s, t, _) in enumerate(rows)], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, good) for i, (_, _, good) in enumerate(rows) if good is not None], "doc_id long, good int")

    def right(rounds):
        found = score_quality(docs.filter("source like 'other%'"), fit_quality(docs, labels, rounds=rounds)).collect()
        return sum((r.content_score > 0.8) == rows[r.doc_id][1].startswith("fine") and abs(r.content_score - 0.5) > 0.3 for r in found) / len(found)

    assert right(0) < 0.6
    assert right(2) > 0.95


def test_quality_job_reads_each_text_once(spark, sf001, monkeypatch):
    # Between fitting and scoring, the features of the documents take the place of their texts.
    seen = []
    for name in ("fit_quality", "score_quality"):
        work = getattr(jobs.quality, name)
        monkeypatch.setattr(jobs.quality, name, lambda docs, *rest, work=work: seen.append(docs.columns) or work(docs, *rest))
    found = {r.doc_id: r for r in jobs.quality_scores(spark, sf001).collect()}
    assert len(seen) == 2 and not any("text" in columns for columns in seen)
    monkeypatch.undo()
    docs = Tables(spark, sf001)["documents"]
    direct = score_quality(docs, jobs.quality_models(spark, docs, sf001)).collect()
    assert len(found) == len(direct) and all(abs(found[r.doc_id].score - r.score) < 1e-9 for r in direct)


def test_content_features_count_words_and_signs():
    features, weights = content_features("Yes yes, no", {b"\0es,": 1, b"\0follow 0": 2, b"\0new 8 of 2": 3})
    assert len(features) == 6 and list(features[-2:]) == [2, 3] and 1 in features
    assert np.allclose(weights, [0.5] * 6)


def test_few_labels_of_one_kind_are_enough(spark, sf001):
    tables = Tables(spark, sf001)
    labels = tables["labels"].selectExpr("doc_id", "quality as good")
    few = labels.filter("good = 1").unionByName(labels.filter("good = 0").orderBy("doc_id").limit(3))
    assert fit_quality(tables["documents"], few) is not None


def test_quality_of_odd_rows(spark, sf001):
    tables = Tables(spark, sf001)
    models = jobs.quality_models(spark, tables["documents"], sf001)
    odd = spark.createDataFrame([(None, None, None, None, 1), (1, "", "s", "en", 2), (1, "#### " * 90_000, None, None, 3)],
                                "doc_id long, text string, source string, lang string, score int")
    found = score_quality(odd, models).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 for r in found)
    kept = drop_low_quality(odd, models)
    assert kept.columns == odd.columns and 3 not in [r.score for r in kept.collect()]
    assert drop_low_quality(odd, None).count() == 3
    assert score_quality(odd.limit(0), models).count() == 0
    assert fit_quality(tables["documents"], tables["labels"].selectExpr("doc_id", "1 as good")) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline_runs_on_small_and_odd_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = before = Tables(spark, tables)["documents"]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == before.columns
    encoded = corpus_pipeline.run(spark, tables)
    assert 0 < encoded.count() <= 2 * before.count()
    assert encoded.filter("n_tokens * 4 != octet_length(ids)").count() == 0


def test_stages_do_not_depend_on_partitions(spark, sf001):
    docs = Tables(spark, sf001)["documents"]
    for stage in (corpus_pipeline.dissimilar_documents, corpus_pipeline.mixed_sources):
        found = [sorted(r.doc_id for r in stage(spark, docs.repartition(n), sf001).select("doc_id").collect()) for n in (3, 7)]
        assert found[0] == found[1]


def test_every_letter_of_a_long_run_counts(spark):
    # Two languages made up for the test, each with letters of its own.
    rnd = random.Random(3)
    word = lambda letters, size: "".join(rnd.choices(letters, k=size))
    docs = [(" ".join(word(letters, 6) for _ in range(40)), lang)
            for _ in range(20) for letters, lang in (("abcdef", "aa"), ("mnopqr", "mm"))]
    model = fit_languages(spark.createDataFrame(docs, "text string, lang string"))
    run = spark.createDataFrame([(1, word("abcdef", 40) + word("mnopqr", 400))], "doc_id long, text string")
    assert label_languages(run, model).first().lang_pred == "mm"


def test_all_sampled_texts_share_the_word_budget(spark):
    # Words made up for the test: every half of every text has one of its own.
    names = [a + b for a in "abcde" for b in "vwxyz"][:20]
    docs = [(" ".join([names[2 * k]] * 60 + [names[2 * k + 1]] * 60), "aa") for k in range(10)]
    model = fit_languages(spark.createDataFrame(docs, "text string, lang string"), words=240)
    assert set(model.lexicon) == set(names)
