"""Periodic stretches of words, found on a grammar that compresses the texts.

Pairs of neighbouring words that occur often are replaced by a new symbol, then
pairs of symbols, as Re-Pair does, until no pair occurs twice; what is left is
paired up to one symbol per text. A periodic stretch either lies within one half
of a symbol or crosses the boundary between its halves. Crossing stretches are
searched once per symbol, however often the symbol occurs, and then copied to all
places that it was derived to. The longest of the intervals found are the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.rows import in_slices

LEAST_WORDS = 6  # a run has so many words at least
LEAST_PERIODS = 4  # and repeats its period so many times
BATCH_WORDS = 250_000  # words of texts that share one grammar; a longer text has one of its own
KNOWN_WORDS = 2_000_000
RUN = ("start", "length", "period")


@dataclass
class Derivations:
    """All places where symbols were derived: symbol, and the span and inner boundary in the texts."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places sorted by key, then place; whether each has the key of the one before it; and small numbers for the keys."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 63:
        order = np.sort((keys << bits) | np.arange(len(keys))) & ((1 << bits) - 1)  # much faster than argsort
    else:
        order = np.argsort(keys, kind="stable")
    ordered, numbers = keys[order], np.empty(len(keys), np.int64)
    same = np.append(False, ordered[1:] == ordered[:-1])[:len(keys)]
    numbers[order] = np.cumsum(~same) - 1
    return order, same, numbers


def _frequent_pairs(pairs: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs to replace, and each pair's number.

    Of two overlapping pairs the more frequent one is replaced; a stretch of one
    and the same pair (a a a a) is cut from its left end.
    """
    number = _grouped(pairs)[2]
    counts = np.bincount(number)
    rank = np.where(inside & (counts[number] > 1), counts[number] * len(counts) + number, -1)
    before, after = np.append(-2, rank[:-1]), np.append(rank[1:], -2)
    first = np.maximum.accumulate(np.where(before != rank, np.arange(len(rank)), 0))
    offset = np.arange(len(rank)) - first
    chosen = (rank >= 0) & (offset % 2 == 0) & ((offset > 0) | (before < rank)) & (after <= rank)
    return np.flatnonzero(chosen), number


def derive(words: np.ndarray, owners: np.ndarray) -> Derivations:
    """Compress texts, given as word numbers one after the other and the text of each word, to a symbol per text."""
    symbols, starts, ends = words.astype(np.int64), np.arange(len(words)), np.arange(1, len(words) + 1)
    count, frequent, found = int(words.max(initial=0)) + 1, True, []
    while True:
        inside = owners[1:] == owners[:-1]
        if not inside.any():
            return Derivations(*map(np.concatenate, zip(*found, strict=True))) if found else Derivations(*[np.empty(0, np.int64)] * 4)
        if frequent:
            at, number = _frequent_pairs(np.where(inside, symbols[:-1] * count + symbols[1:] + 1, 0), inside)
            frequent = len(at) > 0
        if not frequent:
            first = np.maximum.accumulate(np.where(np.append(True, ~inside), np.arange(len(symbols)), 0))
            at = np.flatnonzero(inside & ((np.arange(len(symbols)) - first)[:-1] % 2 == 0))
            number = np.arange(len(symbols))
        used = np.zeros(len(symbols), bool)
        used[number[at]] = True
        new = count + (np.cumsum(used) - 1)[number[at]]
        found.append((new, starts[at], starts[at + 1], ends[at + 1]))
        symbols[at], ends[at] = new, ends[at + 1]
        count += int(used.sum())
        left = np.ones(len(symbols), bool)
        left[at + 1] = False
        symbols, starts, ends, owners = symbols[left], starts[left], ends[left], owners[left]


def crossing_runs(words: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows (span, start, end, period) of all periodic stretches that cross the middle of a span, cut at its borders.

    For periods between ``size`` / 2 and ``size`` words, the next place with the
    same ``size`` words lies exactly one smallest period ahead anywhere well
    inside a run. A few places before the middle are therefore enough to find it.
    """
    found, size, keys = [], 1, words
    while len(wide := np.flatnonzero(end - start >= max(LEAST_WORDS, LEAST_PERIODS * (size // 2 + 1)))):
        order, same, names = _grouped(keys)
        gaps = np.full(len(keys), len(keys))  # how far the next place with the same words is
        gaps[order[:-1][same[1:]]] = np.diff(order)[same[1:]]
        places = middle[wide, None] - max(size // 2, 1) * np.arange(6)
        period = gaps[np.clip(places, 0, len(gaps) - 1)]
        fits = (places >= start[wide, None]) & (period <= size) & (2 * period > size) & (places + period + size <= end[wide, None])
        rows, columns = np.nonzero(fits)
        known = {}
        for span, place, p in zip(wide[rows].tolist(), places[rows, columns].tolist(), period[rows, columns].tolist(), strict=True):
            if known.get((span, p), place + 1) <= place:
                continue  # in the stretch found last
            low, high = int(start[span]), int(end[span])
            breaks = low + np.flatnonzero(words[low:high - p] != words[low + p:high])
            at = int(np.searchsorted(breaks, place))
            first = int(breaks[at - 1]) + 1 if at else low
            last = (int(breaks[at]) if at < len(breaks) else high - p) + p
            known[span, p] = first
            if last - first >= max(LEAST_WORDS, LEAST_PERIODS * p) and first < middle[span] < last:
                found.append((span, first, last, p))
        if 2 * size >= len(names):
            break
        keys = names[:-size] * len(names) + names[size:]
        size *= 2
    return np.array(found, np.int64).reshape(-1, 4)


def find_runs(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Rows (text, start, end, period) of all runs, sorted; places count from the first word of all texts."""
    words = _grouped(words)[2]
    places = derive(words, owners)
    kinds, first = np.unique(places.symbol, return_index=True)
    runs = crossing_runs(words, places.start[first], places.middle[first], places.end[first])
    order = np.argsort(places.symbol, kind="stable")
    copies = [(runs[:0, 0],) * 3]
    for span, start, end, period in runs.tolist():
        low, high = np.searchsorted(places.symbol, [kinds[span], kinds[span] + 1], sorter=order)
        shift = places.start[order[low:high]] - places.start[first[span]]
        copies.append((shift + start, shift + end, np.full(len(shift), period)))
    start, end, period = map(np.concatenate, zip(*copies, strict=True))
    # Of the intervals with one period, those inside another were cut at a symbol's border.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + end)
    whole = np.append(True, reach[1:] > reach[:-1])[:len(start)]
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return np.stack([owners[start[order]], start[order], end[order], period[order]], 1)


class _WordNumbers(dict):
    """Numbers for the words that a task meets."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _describe(texts: list[list[bytes]], numbers: _WordNumbers) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs (start, length, period) of each text, given as its words, and the text without the repeats."""
    sizes = np.array([len(words) for words in texts], np.int64)
    if len(numbers) > KNOWN_WORDS:
        numbers.clear()
    flat = np.fromiter((numbers[w] for words in texts for w in words), np.int64, sizes.sum())
    runs = find_runs(flat, np.repeat(np.arange(len(texts)), sizes))
    firsts, bounds = np.cumsum(sizes) - sizes, np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    for k, words in enumerate(texts):
        mine = [(start - int(firsts[k]), end - start, p) for _, start, end, p in runs[bounds[k]:bounds[k + 1]].tolist()]
        kept = words
        if mine:
            keep = np.ones(len(words), bool)
            for start, length, period in mine:
                keep[start + period:start + length] = False
            kept = [words[i] for i in np.flatnonzero(keep)]
        yield mine, b" ".join(kept)


def _most_repeated(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the greatest length / period, compared exactly; ties: smallest start, then period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = _WordNumbers()

    def done(ids: list, texts: list) -> pa.RecordBatch:
        columns: list[list] = [[] for _ in range(7)]
        for runs, collapsed in _describe(texts, numbers):
            start, length, period = _most_repeated(runs) or (None, None, None)
            row = (len(runs), start, length, period, period and 1000 * length // period,
                   [dict(zip(RUN, run, strict=True)) for run in runs], collapsed.decode("utf-8", "replace"))
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        kinds = [pa.int64()] * 5 + [pa.list_(pa.struct([(name, pa.int64()) for name in RUN])), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(ids), *map(pa.array, columns, kinds)],
            names=["id", "n_runs", "start", "length", "period", "exponent_milli", "runs", "collapsed"])

    for batch in in_slices(batches):
        texts, total, first = [], 0, 0
        for k, text in enumerate(batch.column("text").to_pylist()):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            if texts and total + len(words) > BATCH_WORDS:
                yield done([batch.column("id").slice(first, len(texts))], texts)
                texts, total, first = [], 0, k
            texts.append(words)
            total += len(words)
        if texts:
            yield done([batch.column("id").slice(first, len(texts))], texts)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its runs, the most repeated one of them, and the text without the repeats.

    A run is a longest stretch of at least LEAST_WORDS words that repeats its
    smallest period LEAST_PERIODS times or more. ``runs`` lists all of a text
    (start, length and period in words) by start, then period; start, length,
    period and exponent_milli (thousandths of length / period) are those of the
    one with most repeats and null without a run. ``collapsed`` keeps of every run
    its first period only, words joined by one blank. Texts are split at ASCII
    white space; a null text has no words.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_runs_of_batches, (
        f"id {kind}, n_runs bigint, start bigint, length bigint, period bigint, exponent_milli bigint, "
        "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    ).withColumnRenamed("id", id_col)
