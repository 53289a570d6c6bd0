"""URL parts, rules and the language-model verdict."""

import math
import random
from collections import Counter

import pytest

from returnlens.llm.url_filter import CHARACTERS, ORDER, STRENGTH, filter_urls, log_ratios, markov_counts

RULES = {"net/": "block", "example.net/en/": "allow", "bad.org/": "block", "good.org/": "allow", "good.org/x/y": "block"}


def test_parts_and_rules(spark):
    cases = {
        "http://A.Example.NET/en/1?q=/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://good.org/x/yz#top": ("good.org", "/x/yz", "good.org/x/y", "block"),
        "http://notgood.org?x://y/z": ("notgood.org", "", None, "allow"),
        "good.org/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "a\nb://good.org/é\n/": ("good.org", "/é\n/", "good.org/", "allow"),
        "x://net": ("net", "", None, "allow"), "http://É.net/" + "a/" * 20_000: ("É.net", "/" + "a/" * 20_000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert found == dict(enumerate(cases.values()))
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_undecided_urls_follow_the_models(spark):
    # Addresses made up for the test: pill and casino names on one side, plain words on the other.
    rnd = random.Random(4)
    bad, good = ["pills", "casino", "bets", "cheap", "win"], ["library", "school", "garden", "museum", "city"]
    name = lambda words: "-".join(rnd.choices(words, k=2))
    rows = [(f"http://{name(words)}.{host}/{rnd.choice(words)}/{rnd.randrange(99)}", None)
            for _ in range(400) for words, host in ((bad, "bad.org"), (good, "good.org"))]
    rows += [(f"http://{name(words)}.com/{rnd.choice(words)}/{rnd.randrange(99)}", verdict)
             for _ in range(200) for words, verdict in ((bad, "block"), (good, "allow"))]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)], "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    right = [found[i].verdict == verdict for i, (_, verdict) in enumerate(rows) if verdict]
    assert sum(right) / len(right) > 0.97
    assert all(math.isfinite(r.score) for r in found.values() if r.rule is None)


def test_scores_rest_on_exact_counts(spark):
    # Addresses made up for the test, with far more different character sequences than a small table holds.
    rnd = random.Random(7)
    urls = [(i, "a.org", "/" + "".join(rnd.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=60)), i % 3 == 0) for i in range(3000)]
    data = spark.createDataFrame(urls, "row long, host string, path string, rejected boolean")
    found = {r.row: r.score for r in log_ratios(data.filter("row < 50"), markov_counts(data)).collect()}

    steps = lambda host, path: [("\x02" * ORDER + host + path)[i:i + ORDER + 1] for i in range(len(host + path))]
    counts = {False: Counter(), True: Counter()}
    for _, host, path, rejected in urls:
        for s in steps(host, path):
            counts[rejected].update((s[ORDER - k:ORDER], after) for k in range(ORDER + 1) for after in (s[ORDER], ""))

    def chance(s: str, rejected: bool) -> float:
        estimate = 1 / CHARACTERS
        for k in range(ORDER + 1):
            context = s[ORDER - k:ORDER]
            estimate = (counts[rejected][context, s[ORDER]] + STRENGTH * estimate) / (counts[rejected][context, ""] + STRENGTH)
        return estimate

    for row, host, path, _ in urls[:50]:
        ratios = [math.log(chance(s, True) / chance(s, False)) for s in steps(host, path)]
        assert found[row] == pytest.approx(sum(ratios) / len(ratios), abs=1e-9)
