"""Quality classifier by co-training on two views of a document.

One classifier sees the text's content, the other what is known about the page:
its source, language and size. Both start from the labelled documents. In each
round both score all unlabelled documents of the corpus; those that either one is
surest about are labelled by it, and the other learns from them. In the end both
are calibrated on labelled documents kept aside, and the mean of their log-odds
scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.rows import in_slices
from returnlens.sources.store import materialize

WIDTH = 1 << 16  # hashed features of each view
NAME_CACHE = 100_000
VIEWS = ("content_view", "page_view")
VIEW_COLUMNS = ("content_features", "content_weights", "page_features", "page_weights")


class _Slots(dict):
    """Names that return often (word ends, sources, sizes) to feature numbers."""

    def __missing__(self, name: bytes) -> int:
        if len(self) >= NAME_CACHE:
            self.clear()
        slot = self[name] = xxhash.xxh3_64_intdigest(name) % WIDTH
        return slot


def content_features(text: str, slots: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words, their last signs, and how often words repeat, as feature numbers and weights.

    Words are hashed anew each time: most are rare, and looking them up in a large table takes longer.
    """
    words = text.encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    signs = [slots[b"\0" + w[-3:]] for w in words if not w[-1:].isalnum()]
    found = np.append((hashes % WIDTH).astype(np.int64), np.array(signs, np.int64))
    features, counts = np.unique(found, return_counts=True)
    weights = 1 + np.log(counts)
    weights /= max(np.sqrt((weights ** 2).sum()), 1e-9)
    follow = int(np.count_nonzero(hashes[1:] == hashes[:-1]))
    extra = [slots[b"\0follow %d" % (8 * follow // max(len(words), 1))],
             slots[b"\0new %d of %d" % (8 * len(set(words)) // max(len(words), 1), len(words).bit_length())]]
    return np.append(features, extra), np.append(weights, [0.5, 0.5])


def page_features(size: int, source: str | None, lang: str | None, slots: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """What is known about a page without looking at its text: source, language and size."""
    names = [f"source {source}", f"lang {lang}", f"size {size.bit_length()}", f"source {source} lang {lang}"]
    found = np.unique([slots[n.encode("utf-8", "replace")] for n in names])
    return found, np.full(len(found), len(found) ** -0.5)


@dataclass
class Logistic:
    """Logistic regression over sparse rows, fitted by full-batch gradient steps with a scale per feature."""

    weights: np.ndarray
    bias: float = 0.0
    slope: float = 1.0  # calibration: log-odds are slope * raw + shift
    shift: float = 0.0

    @classmethod
    def fit(cls, rows: list, labels: np.ndarray, steps: int = 120, decay: float = 1e-4) -> Logistic:
        features, values, owners = _flat(rows)
        model, scale, bias_scale = cls(np.zeros(WIDTH)), np.full(WIDTH, 1e-8), 1e-8
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) / len(labels)
        for _ in range(steps):
            error = (_chance(model.raw(features, values, owners, len(rows))) - labels) * balance
            slope = np.bincount(features, values * error[owners], WIDTH) + decay * model.weights / len(labels)
            scale += slope ** 2
            bias_scale += error.sum() ** 2
            model.weights -= 0.5 * slope / np.sqrt(scale)
            model.bias -= 0.5 * error.sum() / np.sqrt(bias_scale)
        return model

    def raw(self, features, values, owners, count: int) -> np.ndarray:
        return np.bincount(owners, values * self.weights[features], count) + self.bias

    def log_odds(self, rows: list) -> np.ndarray:
        return self.slope * self.raw(*_flat(rows), len(rows)) + self.shift

    def calibrate(self, rows: list, labels: np.ndarray, steps: int = 50) -> None:
        """Fit slope and shift on documents that the weights were not fitted on, by Newton steps."""
        x = np.stack([self.raw(*_flat(rows), len(rows)), np.ones(len(rows))], 1)
        line = np.array([1.0, 0.0])
        for _ in range(steps):
            p = _chance(x @ line)
            pull = x.T @ (p - labels) + 1e-2 * (line - [1.0, 0.0])
            line -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), pull)
            line = np.clip(line, [0.05, -20], [20, 20])
        self.slope, self.shift = line


def _flat(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    features = np.concatenate([f for f, _ in rows]) if rows else np.empty(0, np.int64)
    values = np.concatenate([v for _, v in rows]) if rows else np.empty(0)
    return features, values, np.repeat(np.arange(len(rows)), [len(f) for f, _ in rows])


def _chance(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def _view_columns(batch: pa.RecordBatch, slots: dict[bytes, int]) -> list[pa.Array]:
    """Every document's features in both views, as ``VIEW_COLUMNS``."""
    rows = list(zip(*(batch.column(c).to_pylist() for c in ("text", "source", "lang")), strict=True))
    columns = []
    for view in ([content_features(text or "", slots) for text, _, _ in rows],
                 [page_features(len(text or ""), source, lang, slots) for text, source, lang in rows]):
        offsets = pa.array(np.cumsum([0, *(len(f) for f, _ in view)]), pa.int32())
        features, weights, _ = _flat(view)
        columns += [pa.ListArray.from_arrays(offsets, pa.array(features, pa.int32())),
                    pa.ListArray.from_arrays(offsets, pa.array(weights, pa.float64()))]
    return columns


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slots = _Slots()
    for batch in in_slices(batches):
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *_view_columns(batch, slots)], names=["doc_id", *VIEW_COLUMNS])


def stored_views(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs``, with its doc_id and its features in both views.

    ``fit_quality`` and ``score_quality`` take these rows in place of the
    documents, so that a job which needs both reads every text once.
    """
    if set(VIEW_COLUMNS) <= set(docs.columns):
        return docs
    source = docs.select("doc_id", "text", "source", "lang")
    kind = source.schema["doc_id"].dataType.simpleString()
    lists = ", ".join(f"{c} array<{'int' if k % 2 == 0 else 'double'}>" for k, c in enumerate(VIEW_COLUMNS))
    stored = source.mapInArrow(_views, f"doc_id {kind}, {lists}")
    return materialize(stored.withColumns({"row": F.monotonically_increasing_id(), "content": F.xxhash64(VIEW_COLUMNS[0])}), "quality_views")


def _read_view(table: pa.Table | pa.RecordBatch, view: int) -> list[tuple[np.ndarray, np.ndarray]]:
    features, weights = (table.column(c).to_pylist() for c in VIEW_COLUMNS[2 * view:2 * view + 2])
    return [(np.array(f, np.int64), np.array(w)) for f, w in zip(features, weights, strict=True)]


def _view_odds(models: tuple[Logistic, Logistic], columns: list[pa.Array]) -> list[np.ndarray]:
    """Both views' log-odds of documents given as ``VIEW_COLUMNS``."""
    odds = []
    for model, lists, weights in zip(models, columns[::2], columns[1::2], strict=True):
        owners = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        raw = model.raw(lists.flatten().to_numpy(), weights.flatten().to_numpy(), owners, len(lists))
        odds.append(model.slope * raw + model.shift)
    return odds


def _log_odds(models):
    """Both views' log-odds for stored features, with a number that equal contents share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            odds = _view_odds(models.value, [batch.column(c) for c in VIEW_COLUMNS])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), batch.column("content"), *map(pa.array, odds)],
                                             names=["row", "doc_id", "content", *VIEWS])
    return run


def _set_aside(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places to learn from and to calibrate on: a fifth of either label is kept aside, or none of a very rare one."""
    train, aside = [], []
    for label in (0, 1):
        places = np.flatnonzero(labels == label)
        rare = len(places) < 5
        aside.append(places if rare else places[::5])
        train.append(places if rare else np.setdiff1d(places, places[::5]))
    return np.concatenate(train), np.concatenate(aside)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000, rounds: int = 3, handed: int = 300,
                confidence: float = 0.95) -> tuple[Logistic, Logistic] | None:
    """Classifiers for both views; None if the labelled documents are not of both kinds.

    ``docs`` has doc_id, text, source and lang, or is what ``stored_views`` made of
    them; ``labels`` has doc_id and good (0 or 1).
    Of either label ``sample`` documents at most are learned from, chosen by a hash
    of their id. In each round all unlabelled documents are scored on the cluster,
    and the surest of the whole corpus, ``handed`` for each view and label at most
    and none below ``confidence``, are learned from by the other view. Documents
    with equal content are handed over once. The driver holds features of these
    few documents only, never their texts.
    """
    context, order = docs.sparkSession.sparkContext, (F.xxhash64("doc_id"), "doc_id", "row")
    stored = stored_views(docs).withColumns({c: F.col(c).cast("array<float>") for c in VIEW_COLUMNS[1::2]})  # enough to learn from
    kind = stored.schema["doc_id"].dataType.simpleString()
    marks = materialize(labels.filter("doc_id is not null and good is not null").groupBy("doc_id").agg(F.min("good").alias("good")), "quality_marks")

    def fetch(picked: list[tuple[int, int]]) -> tuple[list[list], np.ndarray]:
        """Features in both views, and labels, of a bounded list of (row, label)."""
        wanted = docs.sparkSession.createDataFrame(picked, "row bigint, label int")
        table = stored.join(F.broadcast(wanted), "row").select("label", *VIEW_COLUMNS, "doc_id", "row").orderBy(*order).toArrow()
        return [_read_view(table, k) for k in range(len(VIEWS))], table.column("label").to_numpy()

    known = stored.select("row", "doc_id").join(marks, "doc_id")
    picked = [(r.row, good) for good in (0, 1) for r in known.filter(F.col("good") == good).orderBy(*order).limit(sample).collect()]
    if len({good for _, good in picked}) < 2:
        return None
    views, given = fetch(picked)
    train, aside = _set_aside(given)
    taught = [([view[i] for i in train], list(given[train])) for view in views]
    least, handed_over = float(np.log(confidence / (1 - confidence))), [set(), set()]

    def fit() -> tuple[Logistic, Logistic]:
        models = tuple(Logistic.fit(rows, np.array(marked)) for rows, marked in taught)
        for model, view in zip(models, views, strict=True):
            model.calibrate([view[i] for i in aside], given[aside])
        return models

    models = fit()
    for turn in range(rounds):
        scored = stored.mapInArrow(_log_odds(context.broadcast(models)), f"row bigint, doc_id {kind}, content bigint, content_view double, page_view double")
        scored = materialize(scored.join(marks, "doc_id", "left_anti"), "quality_round")
        for k, view in enumerate(VIEWS):
            surest = []
            for label, odds in ((1, F.col(view)), (0, -F.col(view))):
                one = scored.filter(odds >= least).groupBy("content").agg(F.max(F.struct(odds.alias("odds"), "doc_id", "row")).alias("best"))
                best = one.orderBy(F.desc("best.odds"), "best.doc_id").limit(handed * (turn + 1)).collect()
                surest += [(r.best.row, label) for r in best if r.content not in handed_over[k]][:handed]
                handed_over[k] |= {r.content for r in best}
            if surest:
                (content, page), marked = fetch(surest)
                rows, known_labels = taught[1 - k]
                rows += (page, content)[k]
                known_labels += list(marked)
        models = fit()
    return models


def _scores(models: tuple[Logistic, Logistic] | None, columns: list[pa.Array]) -> np.ndarray:
    """Chances of being good by content, by page and by both, a row for each, of documents given as ``VIEW_COLUMNS``."""
    if not models:
        return np.ones((3, len(columns[0])))
    content, page = _view_odds(models, columns)
    return _chance(np.stack([content, page, (content + page) / 2]))


def score_quality(docs: DataFrame, models: tuple[Logistic, Logistic] | None) -> DataFrame:
    """One row per row of ``docs``: doc_id, content_score, page_score and score, all chances from 0 to 1.

    ``docs`` has doc_id, text, source and lang, each of which may be null, or is what
    ``stored_views`` made of them; a null text counts as empty. Without models every
    document scores 1, as nothing speaks against any.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    known = set(VIEW_COLUMNS) <= set(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches) if known else _views(batches):
            scores = _scores(shared.value, [batch.column(c) for c in VIEW_COLUMNS])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, scores)],
                                             names=["doc_id", "content_score", "page_score", "score"])

    source = docs.select("doc_id", *(VIEW_COLUMNS if known else ("text", "source", "lang")))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, content_score double, page_score double, score double")


def drop_low_quality(docs: DataFrame, models: tuple[Logistic, Logistic] | None, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _Slots()
        for batch in in_slices(batches):
            yield batch.filter(pa.array(_scores(shared.value, _view_columns(batch, slots))[2] >= least))

    return docs.mapInArrow(run, docs.schema)
