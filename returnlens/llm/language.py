"""Language identification with a linear-chain conditional random field over words.

Each word gets a language, so that texts which switch languages are labelled
piece by piece. Beginnings, endings, character n-grams and a lexicon of telling
words speak for the languages of a word, learned transitions for staying or
switching, and forward-backward gives each word's chances given the whole text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count, groupby, islice

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WIDTH = 1 << 17  # hashed features
WORD = regex.compile(r"\p{L}[\p{L}\p{M}'’]{0,39}[\p{M}'’]*")  # longer runs, as in scripts without blanks, are several words
UNKNOWN = "und"
WORD_CACHE = 500_000
BATCH_WORDS = 400_000  # words whose chains are run together


class _Slots(dict):
    """Feature names to numbers; there are far fewer names than words."""

    def __missing__(self, name: str) -> int:
        if len(self) > WORD_CACHE:
            self.clear()
        slot = self[name] = xxhash.xxh3_64_intdigest(name) % WIDTH
        return slot


def word_features(word: str, lexicon: dict[str, str], slots: dict[str, int]) -> list[int]:
    """Feature numbers of one lower-case word: affixes, character trigrams, single letters and lexicon entries."""
    padded = f"<{word}>"
    names = ["b" + padded[:3], "b" + padded[:4], "e" + padded[-3:], "e" + padded[-4:], *set(word),
             *{padded[k:k + 3] for k in range(len(padded) - 2)}]
    if word in lexicon:
        names += ["w" + word, "lexicon " + lexicon[word]]
    return [slots[n] for n in names]


def forward_backward(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray,
                     count_moves: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each language per word, and expected moves summed over all chains (zeros without ``count_moves``).

    ``scores`` (words x languages) holds the chains one after the other. Chains
    run side by side, the longest first; one leaves when its words are used up.
    Meanwhile the words are sorted by step, so that each step is one slice.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    steps = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(steps), side="left")
    places = np.concatenate([starts[:0], *(starts[:n] + t for t, n in enumerate(alive))])
    firsts = np.cumsum(alive) - alive
    now = [slice(k, k + n) for k, n in zip(firsts, alive, strict=True)]
    before = [slice(0, 0), *(slice(k, k + n) for k, n in zip(firsts[:-1], alive[1:], strict=True))]
    emit, move = scores[places], np.exp(moves - moves.max())
    emit -= emit.max(1, keepdims=True)
    np.exp(emit, out=emit)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    for t in range(steps):
        here = emit[now[t]] if t == 0 else emit[now[t]] * (ahead[before[t]] @ move)
        ahead[now[t]] = here / here.sum(1, keepdims=True)
    pairs = np.zeros_like(move)
    for t in range(steps - 1, 0, -1):
        here = emit[now[t]] * back[now[t]]
        value = here @ move.T
        if count_moves:
            last = ahead[before[t]]
            pairs += (last / (last * value).sum(1, keepdims=True)).T @ here * move
        back[before[t]] = value / value.sum(1, keepdims=True)
    ahead *= back
    ahead /= ahead.sum(1, keepdims=True)
    chances = back  # its memory is free now
    chances[places] = ahead
    return chances, pairs


@dataclass(eq=False)
class LanguageModel:
    """Weights of features and moves for a list of languages."""

    languages: list[str]
    lexicon: dict[str, str]
    weights: np.ndarray
    moves: np.ndarray

    def word_scores(self, words: list[str], slots: dict[str, int]) -> np.ndarray:
        """How much each word's features speak for each language."""
        found = [word_features(w, self.lexicon, slots) for w in words]
        starts = np.cumsum([0, *map(len, found)])[:-1]
        return np.add.reduceat(self.weights[np.fromiter(chain.from_iterable(found), np.int64)], starts)


class WordTable:
    """Scores of the words met so far, a row for each."""

    def __init__(self, model: LanguageModel):
        self.model, self.slots, self.rows = model, _Slots(), defaultdict(count().__next__)
        self.scores = np.empty((0, len(model.languages)))

    def mean_chances(self, texts: list[list[str]]) -> np.ndarray:
        """Mean chance of each language over the words of each text (none of them empty)."""
        if len(self.rows) > WORD_CACHE:
            self.__init__(self.model)
        lengths = np.array(list(map(len, texts)))
        places = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(texts)), np.int64, lengths.sum())
        if new := list(islice(self.rows, len(self.scores), None)):
            self.scores = np.concatenate([self.scores, self.model.word_scores(new, self.slots)])
        chances, _ = forward_backward(self.scores[places], lengths, self.model.moves, count_moves=False)
        return np.add.reduceat(chances, np.cumsum(lengths) - lengths) / lengths[:, None]


@lru_cache(maxsize=1)
def _word_table(model: LanguageModel) -> WordTable:
    """Kept by a Python worker from task to task."""
    return WordTable(model)


def telling_words(texts: list[tuple[list[str], str]], least: int = 5, share: float = 0.9) -> dict[str, str]:
    """Words seen ``least`` times or more of which one language has ``share`` of all occurrences."""
    counts = Counter((w, language) for words, language in texts for w in words)
    totals = Counter()
    for (word, _), n in counts.items():
        totals[word] += n
    return {w: language for (w, language), n in counts.items() if totals[w] >= least and n >= share * totals[w]}


def fit_chains(texts: list[tuple[list[str], str]], steps: int = 30, piece: int = 12, seed: int = 5) -> LanguageModel:
    """Fit the field on texts of one language each (words, language).

    Pieces of different texts are strung together into chains, so that the moves
    between languages are learned from texts that switch.
    """
    languages = sorted({language for _, language in texts})
    lexicon = telling_words(texts)
    draw = np.random.default_rng(seed)
    pieces = [(words[i:i + piece], languages.index(language)) for words, language in texts for i in range(0, len(words), piece)]
    pieces = [pieces[i] for i in draw.permutation(len(pieces))]
    words = [w for part, _ in pieces for w in part]
    truth = np.repeat([k for _, k in pieces], [len(part) for part, _ in pieces])
    kinds = {w: i for i, w in enumerate(dict.fromkeys(words))}
    slots = _Slots()
    found = [word_features(w, lexicon, slots) for w in kinds]
    owners, features = np.repeat(np.arange(len(found)), list(map(len, found))), np.concatenate(found)
    kind = np.fromiter(map(kinds.__getitem__, words), np.int64, len(words))
    lengths = np.array([sum(len(p) for p, _ in pieces[i:i + 8]) for i in range(0, len(pieces), 8)])
    firsts = np.zeros(len(words), bool)
    firsts[np.cumsum(lengths) - lengths] = True
    size = len(languages)
    seen = np.zeros((size, size))
    np.add.at(seen, (truth[:-1][~firsts[1:]], truth[1:][~firsts[1:]]), 1)
    model = LanguageModel(languages, lexicon, np.zeros((WIDTH, size)), np.zeros((size, size)))
    scale, move_scale = np.full((WIDTH, size), 1e-8), np.full((size, size), 1e-8)
    for _ in range(steps):
        scores = np.stack([np.bincount(owners, model.weights[features, k], len(found)) for k in range(size)], 1)
        chances, pairs = forward_backward(scores[kind], lengths, model.moves)
        chances[np.arange(len(truth)), truth] -= 1
        error = np.stack([np.bincount(kind, chances[:, k], len(found)) for k in range(size)], 1) / len(truth)
        slope = np.stack([np.bincount(features, error[owners, k], WIDTH) for k in range(size)], 1) + 1e-7 * model.weights
        scale += slope ** 2
        model.weights -= 0.1 * slope / np.sqrt(scale)
        push = (pairs - seen) / len(truth) + 1e-4 * model.moves
        move_scale += push ** 2
        model.moves -= 0.2 * push / np.sqrt(move_scale)
    return model


def even_shares(sizes: list[int], total: int) -> list[int]:
    """How much of each of ``sizes`` to take, ``total`` at most: small ones whole, all others the same."""
    shares = [0] * len(sizes)
    for turn, k in enumerate(sorted(range(len(sizes)), key=sizes.__getitem__)):
        shares[k] = min(sizes[k], total // (len(sizes) - turn))
        total -= shares[k]
    return shares


def spread_words(words: list[str], size: int, piece: int = 12) -> list[str]:
    """``size`` of ``words`` at most, in pieces of successive words spread over all of them."""
    if size >= len(words):
        return words
    count, piece = max(size // piece, 1), min(piece, size)
    return [w for k in range(count) for w in words[k * len(words) // count:k * len(words) // count + piece]]


def fit_languages(docs: DataFrame, sample: int = 300, words: int = 50_000) -> LanguageModel | None:
    """Fit on documents with a language: of each language ``sample`` documents at most, chosen by a hash of the text.

    Of one language at most ``words`` words are used, taken evenly from all of its
    documents and from the whole of each. None if no document has a language and a word. ``docs`` has text and lang.
    """
    known = (docs.filter("lang is not null and text is not null")
             .select("lang", "text", F.xxhash64("text").alias("place")))
    order = Window.partitionBy("lang").orderBy("place")
    first = (known.select("lang", "place").distinct().withColumn("turn", F.row_number().over(order))
             .filter(F.col("turn") <= sample).drop("turn"))  # at most ``sample`` rows per language
    rows = known.join(F.broadcast(first), ["lang", "place"]).groupBy("lang", "place").agg(F.min("text").alias("text")).collect()
    texts = []
    for lang, same in groupby(sorted(rows, key=lambda r: (r.lang, r.place)), key=lambda r: r.lang):
        found = [row.text.lower() for row in same]
        shares = even_shares([sum(1 for _ in WORD.finditer(text)) for text in found], words)
        texts += [(spread_words(WORD.findall(text), share), lang) for text, share in zip(found, shares, strict=True) if share]
    return fit_chains(texts) if texts else None


def word_groups(texts: list[str | None], most: int = BATCH_WORDS) -> Iterator[tuple[list[int], list[list[str]]]]:
    """Places and words of the texts that have words, up to ``most`` words at a time (a longer text comes alone).

    Chains that run side by side take as many steps as the longest has words, so
    texts of similar length go together, the shortest first.
    """
    places, held, total = [], [], 0
    for place in sorted(range(len(texts)), key=lambda k: len(texts[k] or "")):
        words = WORD.findall(texts[place].lower()) if texts[place] else []
        if held and total + len(words) > most:
            yield places, held
            places, held, total = [], [], 0
        if words:
            places.append(place)
            held.append(words)
            total += len(words)
    if held:
        yield places, held


def label_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, lang_pred, score.

    ``lang_pred`` has the largest mean chance over all words of the whole text,
    which is ``score``. It is ``und`` with score 0 for a null text or one without
    letters, and for all texts without a model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = _word_table(shared.value) if shared.value else None
        for batch in batches:
            out = pd.DataFrame({"id": batch["id"], "lang_pred": UNKNOWN, "score": 0.0})
            for places, words in word_groups(list(batch["text"]) if table else []):
                found = table.mean_chances(words)
                out.iloc[places, 1] = np.array(table.model.languages)[found.argmax(1)]
                out.iloc[places, 2] = np.clip(found.max(1), 0, 1)
                del words  # before the next group is held
            yield out

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
