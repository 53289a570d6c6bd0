"""Ranked lexical search over all documents with the Best Position Algorithm.

Every task holds inverted lists of the query terms for the documents it reads,
ordered by impact. The lists of a query are read in parallel from the top; each
new document is looked up in the other lists at once, which also tells its
position there. A list's best position is the last one with all positions before
it seen. No document that was not met can score more than the impacts at the best
positions together, so reading stops once that sum is strictly below the score of
the last wanted result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnlens.llm.rows import in_slices
from returnlens.sources.store import materialize

QUERY_BYTES = 16_000_000  # text of the queries that are searched together; their terms are sent to every task
LIST_ENTRIES = 4_000_000  # entries of inverted lists that a task holds at a time
FIRST_STEP = 64  # positions read before the first look at the stopping rule; then twice as many, and so on
GROUPS = 256  # groups in which the tasks' results are merged before the last merge

# Letters and digits of ASCII (A-Z as a-z) and everything beyond ASCII belong to terms; other bytes separate them.
_TERM_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a whole text in order, with repeats; none for a null text."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of ``documents`` documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


@dataclass
class ImpactList:
    """One term's documents in some part of the corpus, in order of document and of impact."""

    docs: np.ndarray  # ascending
    impacts: np.ndarray  # by document
    by_impact: np.ndarray  # places in ``docs``, the largest impact first
    positions: np.ndarray  # by document: its position in ``by_impact``

    @classmethod
    def of(cls, docs: np.ndarray, impacts: np.ndarray) -> ImpactList:
        by_impact = np.argsort(-impacts, kind="stable")
        positions = np.empty_like(by_impact)
        positions[by_impact] = np.arange(len(by_impact))
        return cls(docs, impacts, by_impact, positions)


def best_documents(lists: list[tuple[int, ImpactList]], documents: int, top: int, least: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may be among the ``top`` of a query, with their whole scores.

    ``lists`` has each term's number of repeats in the query and its list. Only
    documents of at least ``least`` points are wanted (the score of the last
    result found elsewhere). All documents that tie for the last place are returned.
    """
    scores, met = np.zeros(documents, np.int64), np.zeros(documents, bool)
    seen = [np.zeros(len(entries.docs), bool) for _, entries in lists]
    best = [0] * len(lists)  # so many positions of each list are seen without a gap
    depth, step, last = 0, FIRST_STEP, least
    while depth < max((len(s) for s in seen), default=0):
        new = np.unique(np.concatenate([x.docs[x.by_impact[depth:depth + step]] for _, x in lists]))
        new = new[~met[new]]
        met[new] = True
        bound = 0
        for k, (times, x) in enumerate(lists):
            at = np.minimum(np.searchsorted(x.docs, new), len(x.docs) - 1)
            found = x.docs[at] == new
            scores[new[found]] += times * x.impacts[at[found]]
            seen[k][x.positions[at[found]]] = True
            gaps = seen[k][best[k]:]
            best[k] += len(gaps) if gaps.all() else int(gaps.argmin())
            if best[k] < len(x.docs):
                bound += times * int(x.impacts[x.by_impact[best[k] - 1]])
        depth, step = depth + step, 2 * step
        reached = scores[met]
        if len(reached) >= top:
            last = max(least, int(np.partition(reached, len(reached) - top)[len(reached) - top]))
        if bound < last:
            break
    wanted = np.flatnonzero(met & (scores >= max(last, 1)))
    return wanted, scores[wanted]


def _postings(vocabulary):
    """Per document its number of terms, and the numbers and counts of those in the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = vocabulary.value
        for batch in in_slices(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column("text").to_pylist():
                words = terms_of(text)
                found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
                known, times = np.unique(found[found >= 0], return_counts=True)
                sizes.append(len(words))
                terms.append(known)
                counts.append(times)
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(t) for t in terms])]), pa.int32())
            flat = [np.concatenate(parts) if parts else np.empty(0) for parts in (terms, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()),
                 *(pa.ListArray.from_arrays(offsets, pa.array(f, pa.int32())) for f in flat)],
                names=["id", "n", "terms", "counts"])
    return run


def _in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task gathered to tables of about LIST_ENTRIES postings."""
    held, entries = [], 0
    for batch in in_slices(batches):
        held.append(batch)
        entries += len(batch.column("terms").flatten())
        if entries >= LIST_ENTRIES:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _order(result: tuple) -> tuple:
    """Results (score, id): larger scores first, then smaller ids, null last."""
    return -result[0], result[1] is None, result[1]


def _search(shared, top: int, kind: pa.DataType):
    """The ``top`` documents of every query among those that a task reads."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, documents, length = shared.value
        results: list[list[tuple]] = [[] for _ in queries]
        for part in _in_parts(batches):
            n = part.column("n").to_numpy()
            rows = part.select(["terms", "counts"]).combine_chunks()
            terms, counts = (rows.column(c).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            sizes = np.array([len(t) for t in rows.column("terms")], np.int64)
            owners = np.repeat(np.arange(len(n)), sizes)
            damping = 25 + (75 * n * documents) // max(length, 1)
            impacts = weights[terms] * ((1_000_000_000 * counts) // (1000 * counts + 8 * damping[owners]))
            order = np.argsort(terms, kind="stable")
            names, starts = np.unique(terms[order], return_index=True)
            spans = dict(zip(names.tolist(), zip(starts, np.append(starts, len(order))[1:], strict=True), strict=True))
            lists: dict[int, ImpactList] = {}
            for k, query in enumerate(queries):
                for term in query.keys() & spans.keys() - lists.keys():
                    at = order[slice(*spans[term])]
                    lists[term] = ImpactList.of(owners[at], impacts[at])
                mine = [(times, lists[term]) for term, times in query.items() if term in lists and weights[term] > 0]
                least = results[k][-1][0] if len(results[k]) == top else 0
                found, scores = best_documents(mine, len(n), top, least)
                ids = part.column("id").take(pa.array(found)).to_pylist()
                results[k] = sorted([*results[k], *zip(scores.tolist(), ids, strict=True)], key=_order)[:top]
        flat = [(k, score, name) for k, found in enumerate(results) for score, name in found]
        columns = list(zip(*flat, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], kind)],
                                         names=["query", "score", "id"])
    return run


def _ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def _search_together(docs: DataFrame, queries: list, top: int) -> DataFrame:
    """Results (query, rank, id, score) of a bounded list of query rows; ``query`` is the place in the list."""
    context = docs.sparkSession.sparkContext
    words = [Counter(terms_of(row.text)) for row in queries]
    numbers = {term: k for k, term in enumerate(dict.fromkeys(term for query in words for term in query))}
    kind = docs.schema["id"].dataType.simpleString()
    index = materialize(docs.mapInArrow(
        _postings(context.broadcast(numbers)), f"id {kind}, n bigint, terms array<int>, counts array<int>"), "postings")
    totals = index.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("length")).first()
    weights = np.zeros(len(numbers), np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the queries' terms only
        weights[row.term] = term_weight(totals.documents, row["count"])
    numbered = [{numbers[term]: times for term, times in query.items()} for query in words]
    shared = context.broadcast((numbered, weights, totals.documents, totals.length or 0))
    arrow_kind = index.select("id").limit(0).toArrow().schema.field("id").type
    found = index.mapInArrow(_search(shared, top, arrow_kind), f"query int, score bigint, id {kind}")
    found = _ranked(found.withColumn("group", F.spark_partition_id() % GROUPS), ["query", "group"], top)
    return _ranked(found.drop("rank", "group"), ["query"], top)


def search(docs: DataFrame, queries: DataFrame, top: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``top`` highest-scoring documents of every query row: query id, rank (from 1), document id, score.

    Scores are whole numbers above 0; equal ones rank by ascending id, null ids
    last. Texts that are null or have no term find nothing and are not found.
    Rows that repeat an id are queries, or documents, of their own. Terms and
    statistics come from all documents and whole texts. Queries are searched in
    blocks of about QUERY_BYTES of text, so that each task can hold a block's terms.
    """
    documents = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = materialize(queries.select(F.monotonically_increasing_id().alias("row"), F.col(query_id).alias("name"),
                                        F.col(query_text).alias("text")), "queries")
    blocks = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    results = []
    for block in range(blocks):
        rows = wanted.filter(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).collect()
        places = docs.sparkSession.createDataFrame([(k, row.row) for k, row in enumerate(rows)], "query int, row bigint")
        results.append(_search_together(documents, rows, top).join(places, "query").drop("query"))
    found = reduce(DataFrame.unionByName, results).join(wanted.select("row", "name"), "row")
    return found.select(F.col("name").alias(query_id), F.col("rank").cast("int").alias("rank"), F.col("id").alias(id_col), "score")
