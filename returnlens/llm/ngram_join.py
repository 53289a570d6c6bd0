"""Near duplicates: all pairs of documents whose word n-gram sets have a Jaccard similarity over a threshold.

The search is a T-occurrence search over inverted lists (n-gram -> documents).
Two sets of similar size that reach the threshold share at least T n-grams, so
at least one of the n - T + 1 shortest lists of one document must hold the
other. Short lists are found on the cluster: list lengths are counted over all
documents, a document keeps its shortest lists only, and documents that meet
there form a block. Inside a block the short lists are merged and the long ones
are probed by binary search, as DivideSkip does, and only documents that reach
the required overlap are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.components import connected_components
from returnlens.llm.rows import free_name, in_slices, repeatable_id, with_row_key
from returnlens.sources.store import materialize

HASH_STEP = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that keeps the order of the words in an n-gram's hash
HASH_SLICES = 4  # lists are counted slice by slice; a document needs the slices that cover its shortest lists
BLOCK_NGRAMS = 4_000_000  # n-grams that one task holds; larger blocks are compared part by part
SEEN_SETS = 1 << 20  # distinct sets a task remembers in order to send repeated ones once


class _WordHashes(dict):
    """64-bit hashes of words, computed once for each word a task meets."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_set(text: str | None, size: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text: A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than ``size`` has its whole word sequence as only
    n-gram; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(size, len(words))
    count = len(words) - span + 1
    grams = np.full(count, span, np.uint64)
    for k in range(span):
        grams = (grams ^ (grams >> np.uint64(29))) * HASH_STEP + codes[k:k + count]
    return np.unique(grams)


def short_lists(n: int, percent: int) -> int:
    """How many of a set's ``n`` lists must be searched so that no partner is missed."""
    return n - -(-n * percent // 100) + 1


def _signatures(size: int, percent: int):
    """Per document its set's size and signature, and the n-grams of the slices that hold its shortest lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = _WordHashes(), set()
        for batch in in_slices(batches):
            n, digests, owners, sizes, grams = [], [], [], [], []
            for text in batch.column("text").to_pylist():
                found = ngram_set(text, size, hashes)
                digest = xxhash.xxh3_128_digest(found.tobytes())
                slices = (found & np.uint64(HASH_SLICES - 1)).astype(np.int64)
                per_slice = np.bincount(slices, minlength=HASH_SLICES)
                last = np.searchsorted(np.cumsum(per_slice), short_lists(len(found), percent))
                if len(seen) >= SEEN_SETS:
                    seen.clear()
                grams.append(found[:0] if digest in seen else found[slices <= last])
                seen.add(digest)
                n.append(len(found))
                digests.append(digest)
                owners.append(int.from_bytes(digest[:8], "little", signed=True))
                sizes.append(per_slice)
            offsets = np.concatenate([[0], np.cumsum([len(g) for g in grams], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate(grams).view(np.int64) if grams else np.empty(0, np.int64)
            counts = pa.array(np.concatenate(sizes) if sizes else np.empty(0, np.int64), pa.int64())
            starts = pa.array(np.arange(len(n) + 1) * HASH_SLICES, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(owners, pa.int64()), pa.ListArray.from_arrays(starts, counts),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(flat, pa.int64()))],
                names=["id", "n", "signature", "owner", "per_slice", "grams"])
    return run


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    """(gram, owner) for the shortest lists of every set, without lists that one document alone is in.

    Lists are ordered by slice, length and n-gram, alike for all documents.
    """
    postings = sets.select("owner", F.explode("grams").alias("gram"))
    # Copies sent by several tasks count too; a list of copies only has one owner and links nothing.
    shared = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("length")).filter("length > 1")
    # The shared lists grow with the corpus, so they are merged with the postings and never broadcast.
    met = materialize(postings.join(shared.hint("merge"), "gram").distinct(), "shared_postings")
    sizes = sets.filter("n > 0").select("owner", "n", "per_slice").distinct()
    met = met.join(sizes, "owner").withColumn("slice", F.col("gram").bitwiseAND(HASH_SLICES - 1).cast("int"))
    own = Window.partitionBy("owner", "slice")
    before = F.aggregate(F.slice("per_slice", 1, F.col("slice")), F.lit(0).cast("bigint"), lambda a, b: a + b)
    unshared = F.get("per_slice", F.col("slice")) - F.count(F.lit(1)).over(own)
    place = before + unshared + F.row_number().over(own.orderBy("length", "gram"))
    needed = F.col("n") - F.ceil(F.col("n") * percent / 100.0 - 1e-9) + 1
    return met.withColumn("place", place).filter(F.col("place") <= needed).select("gram", "owner")


def _blocks(meetings: DataFrame) -> DataFrame:
    """(owner, block): sets that meet in a short list, directly or through others, share a block."""
    first = meetings.groupBy("gram").agg(F.min("owner").alias("first"))
    edges = meetings.join(first, "gram").filter("owner != first").select("owner", "first").distinct()
    found = connected_components(edges)
    roots = found.select(F.col("component").alias("node"), "component").distinct()
    return found.unionByName(roots).toDF("owner", "block")


def linked_sets(sets: list[np.ndarray], percent: int, queries: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of positions that join all sets connected by a similarity of ``percent`` or more.

    Sets that are already connected are not compared again, so the pairs form a
    forest, not the full list of links. With ``queries`` (a mask) only pairs of
    one query and one other set are searched.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owners = np.repeat(np.arange(len(sets)), sizes)
    grams = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(grams, kind="stable")
    keys, starts = np.unique(grams[order], return_index=True)
    ends, lists = np.append(starts[1:], len(grams)), owners[order]
    group, links = np.arange(len(sets)), []
    for q in np.flatnonzero(sizes if queries is None else sizes * queries):
        n = int(sizes[q])
        at = np.searchsorted(keys, sets[q])
        at = at[np.argsort(ends[at] - starts[at], kind="stable")]
        required = -(-n * percent // 100)
        longest = int(ends[at[-1]] - starts[at[-1]])
        long_count = min(required - 1, int(required / (0.01 * math.log2(longest + 1) + 1)))
        short, long = at[:n - long_count], at[n - long_count:]
        merged = np.sort(np.concatenate([lists[starts[k]:ends[k]] for k in short]), kind="stable")
        merged = merged[group[merged] != group[q]]
        found, counts = np.unique(merged, return_counts=True)
        fits = (counts >= required - long_count) & (sizes[found] * percent <= 100 * n) & (sizes[found] * 100 >= n * percent)
        if queries is not None:
            fits &= ~queries[found]
        found, counts = found[fits], counts[fits]
        least = -(-(n + sizes[found]) * percent // (100 + percent))
        for left, k in zip(range(len(long), 0, -1), long, strict=True):
            possible = counts + left >= least
            if not possible.all():
                found, counts, least = found[possible], counts[possible], least[possible]
            if not len(found):
                break
            entries = lists[starts[k]:ends[k]]
            spot = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            counts = counts + (entries[spot] == found)
        for other in found[counts >= least]:
            if group[other] != group[q]:
                links.append((int(q), int(other)))
                group[group == group[other]] = group[q]
    return links


def _search_block(size: int, percent: int):
    """Links within a block of texts; a row that repeats another text's id is recognised by its signature."""
    hashes = _WordHashes()

    def run(block: pa.Table) -> pa.Table:
        names, sets, parts = [], [], []
        for rows in in_slices(block.to_batches()):
            for text, name, part in zip(*(rows.column(c).to_pylist() for c in ("text", "signature", "part")), strict=True):
                found = ngram_set(text, size, hashes)
                if xxhash.xxh3_128_digest(found.tobytes()) == name:
                    names.append(name)
                    sets.append(found)
                    parts.append(part)
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        queries = None if low == high else np.array(parts, np.int64) == low
        links = linked_sets(sets, percent, queries)
        return pa.table({"a": pa.array([names[i] for i, _ in links], pa.binary()),
                         "b": pa.array([names[j] for _, j in links], pa.binary())})
    return run


def _links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of set signatures that connect all sets linked by similarity."""
    blocks = _blocks(_meetings(sets, percent))
    members = sets.join(blocks, "owner").groupBy("block", "signature").agg(F.min("id").alias("member"), F.max("n").alias("n"))
    members = materialize(members, "block_members")
    parts = members.groupBy("block").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).cast("int").alias("parts"))
    members = members.join(parts, "block").withColumn("part", F.expr("pmod(hash(signature), parts)")).drop("n")
    # The members grow with the corpus, so they are merged with the texts and never broadcast.
    texts = docs.join(members.hint("merge"), F.col("id").eqNullSafe(F.col("member")))
    # Texts go to the blocks as they are: they take less room than the hashes of their n-grams.
    pairs = (texts.select("text", "signature", "block", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("other"))
    return pairs.groupBy("block", "low", "high").applyInArrow(_search_block(size, percent), "a binary, b binary")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id (smallest id reachable by links).

    Two documents link when the Jaccard similarity of their sets of ``size``-word
    n-grams is at least ``percent`` / 100. Documents without words (null, empty
    or blank text) have no n-grams and link with nothing, not even each other.
    Rows that repeat an id are separate documents under one id.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    sets = materialize(source.mapInArrow(
        _signatures(size, percent),
        f"id {kind}, n bigint, signature binary, owner bigint, per_slice array<bigint>, grams array<bigint>"), "ngram_sets")
    components = connected_components(_links(source, sets, size, percent)).toDF("signature", "component")
    labelled = sets.select("id", "n", "signature").join(components, "signature", "left").select(
        "id", "n", F.coalesce("component", "signature").alias("component"))
    smallest = labelled.filter("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    joined = labelled.join(smallest, "component", "left")
    return joined.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                         F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, the one with the smallest id.

    Rows without words all stay, as do all columns. Which documents stay does not
    depend on how the rows are partitioned.
    """
    key = free_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    groups = near_duplicates(keyed.select(F.col(key).alias("key"), F.col(text_col).alias("text")), "key", "text", size, percent)
    named = keyed.select(F.col(key).alias("key"), repeatable_id(id_col, text_col, key).alias("name"))
    first = groups.join(named, "key").groupBy("component_id").agg(F.min("name").alias("name"))
    return keyed.join(first.select(F.col("name.key").alias(key)), key, "left_semi").drop(key)
