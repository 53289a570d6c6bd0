"""Source mixing against its targets, and WARC archives as a round trip."""

import base64
import hashlib
import random

import pytest

from returnlens.llm.mixing import exchange, mix_sources, mixed_documents
from returnlens.llm.warc import parse_archive, read_archives, resolve_revisits, write_archives


def expected_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        capped = {s for s in free if share[s] > 2 * sizes[s]}
        if not capped:
            return target | share
        for s in capped:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= capped
    return target


def test_exchange_keeps_words_and_expectation():
    rnd = random.Random(1)
    for _ in range(500):
        a, b, p, q = rnd.randint(1, 50), rnd.randint(1, 50), rnd.uniform(0.01, 0.99), rnd.uniform(0.01, 0.99)
        (up, _), (down, _) = exchange((a, p), (b, q), 0.0), exchange((a, p), (b, q), 1.0)
        for draw in (0.0, 0.5, 1.0):
            x, y = exchange((a, p), (b, q), draw)
            assert x in (0, 1) or y in (0, 1)
            assert 0 <= x <= 1 and 0 <= y <= 1
            assert a * x + b * y == pytest.approx(a * p + b * q)
        rise, fall = up - p, p - down
        assert p == pytest.approx(up * fall / (rise + fall) + down * rise / (rise + fall))


@pytest.mark.parametrize("bucket_rows", [20_000, 40])
def test_sources_come_near_their_targets(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr("returnlens.llm.mixing.BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr("returnlens.llm.mixing.FAN_IN", 3)
    rnd = random.Random(3)
    rows = [(i, "word " * rnd.choice([1, 5, 30, 80]), rnd.choice(["a"] * 9 + ["b", "c", "é", None, "Z"])) for i in range(1500)]
    rows += [(None, None, "a"), (5001, "", None), (5002, "x y", "none"), (5002, "x y", "none"), (5003, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = mix_sources(docs).join(docs.select("doc_id", "source").distinct(), "doc_id", "left").collect()
    sizes, taken, target = {}, {}, {}
    for i, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    first = mix_sources(docs).collect()
    assert len(first) == len(rows)
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    for r in found:
        if r.doc_id in (None, 5002):
            continue
        assert r.taken == r.copies * r.size and r.copies in (0, 1, 2)
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = (r.source_size, r.target)
    expected = expected_targets(sizes)
    for source, (size, aim) in target.items():
        assert size == sizes[source]
        assert aim == pytest.approx(expected[source])
        assert abs(taken[source] - aim) <= 80
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 0), (2, "c", "x", 1)], "doc_id long, text string, source string, times int")
    mixed = mixed_documents(docs, share=2.0)
    assert mixed.columns == docs.columns
    assert sorted(r.doc_id for r in mixed.collect()) == [1, 1, 2, 2]


def test_archives_come_back_whole(spark):
    # Payloads are made up; some contain record ends and a header of their own.
    payloads = ["<p>é</p>", "<p>é</p>", "", None, "a\r\n\r\nWARC/1.1\r\nb", "\r\n\r\n", "long " * 50_000, "<p>é</p>", "\r\n\r\n"]
    rows = [(i, None if i == 3 else f"http://example.org/{i}\r\nX: y", p) for i, p in enumerate(payloads)]
    rows += [(None, "u", "only"), (20, "u", "twice"), (20, "u", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = write_archives(pages)
    found = read_archives(spark, folder).collect()
    assert len(found) == len(rows)
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(last.get(html or "", -1), -1 if i is None else i)
    for r in found:
        if r.page_id is None:
            assert r.record_type == "response"
        elif r.page_id != 20:
            data = (payloads[r.page_id] or "").encode()
            keep = last[payloads[r.page_id] or ""]
            assert r.payload_bytes == len(data)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
            assert (r.record_type, r.refers_to) == (("response", None) if keep == r.page_id else ("revisit", keep))
    assert sorted(r.record_type for r in found if r.page_id == 20) == ["response", "revisit"]
    files = spark.read.format("binaryFile").load(folder + "/part-*").collect()
    blocks = [block for f in files for headers, block in parse_archive(bytes(f.content)) if headers["WARC-Type"] == "response"]
    assert sorted(blocks) == sorted({(p or "").encode() for _, _, p in rows})


def test_small_payloads_are_never_revisits(spark):
    headers = spark.createDataFrame([(0, 1, 3, "A"), (1, 2, 3, "A"), (2, 3, 9, "B"), (3, 4, 9, "B")],
                                    "row long, page_id long, payload_bytes long, payload_digest string")
    found = {r.page_id: (r.record_type, r.refers_to) for r in resolve_revisits(headers, 5).collect()}
    assert found == {1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, write_archives(empty)).count() == 0
