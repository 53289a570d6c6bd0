"""Measurements, failure bits and ablations against plain Python."""

import random
import re
from collections import Counter

from returnlens.llm.quality_rules import POLICIES, RULES, ablations, ledger, passes


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered),
            "n_letters": sum(c.isalpha() for c in text), "n_upper": sum(c.isupper() for c in text)}


def test_ledger_equals_plain_python(spark):
    rnd = random.Random(5)
    words = ["a", "b", "C", "é", "😀x", "#", "**", "longer", "words", "\n", "\n", "\t", "x\x0by"]
    texts = [" ".join(rnd.choices(words, k=rnd.choice([0, 1, 2, 3, 4, 10, 60, 200]))) for _ in range(300)]
    texts += [None, "", "a a a a", "same line\n" * 80, "a b c " * 20_000, "\xa0", "a\r\nb\r\na"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    entries = ledger(docs).withColumns({f"passes_{p}": passes(p) for p in POLICIES})
    rows = [r.asDict() for r in entries.collect()]
    assert len(rows) == len(texts)
    for row in rows:
        expected = measured(texts[row["doc_id"]])
        assert {k: row[k] for k in expected} == expected
        failed = {name for name, rule in RULES.items() if eval(rule, {}, dict(expected))}
        assert row["failures"] == sum(1 << i for i, name in enumerate(RULES) if name in failed)
        for policy, rules in POLICIES.items():
            assert row[f"passes_{policy}"] == (not failed & set(rules))
    for row in ablations(entries, "v1").collect():
        bits = [{n for i, n in enumerate(RULES) if r["failures"] >> i & 1} & set(POLICIES["v1"]) for r in rows]
        assert row.failed == sum(row.rule in b for b in bits)
        assert row.only_this == sum(b == {row.rule} for b in bits)
    assert ledger(docs.limit(0)).count() == 0
