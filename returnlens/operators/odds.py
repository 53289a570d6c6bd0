"""Odds ratios of a logistic regression with many-levelled terms, without regularisation."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.functions.distributions import normal_two_sided
from returnlens.sources.store import materialize

RESULT = "term string, level string, n bigint, coef double, std_error double, p_value double, odds_ratio double"


def _level_counts(profiles: DataFrame, terms: Sequence[str]) -> dict[tuple[str, str], tuple[int, int]]:
    """(term, level) -> rows and hits."""
    pairs = F.explode(F.array(*(F.struct(F.lit(t).alias("term"), F.col(t).alias("level")) for t in terms)))
    counts = profiles.select("n", "hits", pairs.alias("p")).groupBy("p.term", "p.level").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    return {(r.term, r.level): (r.n, r.hits) for r in counts.collect()}


def _sums(beta: np.ndarray, places: dict[tuple[str, str], int], terms: Sequence[str], numeric: Sequence[str]):
    """Information matrix, slope and log-likelihood of the profiles of a task at ``beta``, as numbered cells."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size, total = len(beta), 0.0
        for batch in batches:
            x = np.zeros((len(batch), size))
            x[:, 0] = 1
            for k, name in enumerate(numeric):
                x[:, 1 + k] = batch[name]
            for term in terms:
                at = batch[term].map(lambda level, term=term: places.get((term, level), 0)).to_numpy()
                rows = np.flatnonzero(at)
                x[rows, at[rows]] = 1
            n, hits, odds = batch["n"].to_numpy(), batch["hits"].to_numpy(), x @ beta
            p = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            likelihood = (hits * odds - n * np.logaddexp(0, odds)).sum()
            total = total + np.concatenate([((x.T * (n * p * (1 - p))) @ x).ravel(), x.T @ (hits - n * p), [likelihood]])
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})
    return run


def odds_ratios(rows: DataFrame, outcome: str, numeric: Sequence[str], categorical: Sequence[str], most_steps: int = 60) -> DataFrame:
    """Maximum-likelihood fit of boolean ``outcome``: term, level, n, coef, std_error, p_value (Wald), odds_ratio.

    Rows with a null term are left out. A level whose rows all have one outcome
    has no finite estimate: it gets nulls and its rows leave the fit, again and
    again until no such level is left. A term's first remaining level is its
    reference and has no row; 'intercept' and numeric terms have a null level.
    Equal rows are counted once with their number, and each step of Newton's
    method is one pass over these counts; only sums per pair of levels are collected.
    """
    complete = rows.select(F.col(outcome).alias("hit"), *(F.col(c).cast("double").alias(c) for c in numeric),
                           *(F.col(c).cast("string").alias(c) for c in categorical)).dropna()
    profiles = materialize(complete.groupBy(*numeric, *categorical).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.count_if("hit").cast("double").alias("hits")), "term_profiles")
    first = counts = _level_counts(profiles, categorical)
    while bad := {level for level, (n, hits) in counts.items() if hits in (0, n)}:
        for term in categorical:
            profiles = profiles.filter(~F.col(term).isin([level for t, level in bad if t == term]))
        counts = _level_counts(profiles, categorical)
    levels = {term: sorted(level for t, level in counts if t == term) for term in categorical}
    names = [("intercept", None), *((c, None) for c in numeric), *((t, level) for t in categorical for level in levels[t][1:])]
    places = {name: k for k, name in enumerate(names) if name[1] is not None}
    size, beta, step, best = len(names), np.zeros(len(names)), np.zeros(len(names)), -math.inf
    errors = np.full(size, np.nan)
    for _ in range(most_steps if counts else 0):
        found = profiles.mapInPandas(_sums(beta + step, places, categorical, numeric), "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
        sums = np.array([r.value for r in sorted(found.collect(), key=lambda r: r.cell)])
        information, slope, likelihood = sums[:size * size].reshape(size, size), sums[size * size:-1], sums[-1]
        if likelihood < best - 1e-9 * abs(best):
            step /= 2  # too far
            continue
        beta, best = beta + step, likelihood
        inverse = np.linalg.pinv(information, hermitian=True)
        step, errors = inverse @ slope, np.sqrt(np.maximum(np.diag(inverse), 0))
        if np.abs(step).max() < 1e-9:
            break
    total = int(sum(n for (term, _), (n, _) in first.items() if term == categorical[0]))
    result = []
    for (term, level), coef, error in zip(names, beta.tolist(), errors.tolist()):
        known = counts and error > 0
        result.append((term, level, int(first[term, level][0]) if level is not None else total,
                       *((coef, error, normal_two_sided(coef / error), math.exp(min(coef, 700))) if known else (None,) * 4)))
    result += [(*level, int(n), None, None, None, None) for level, (n, _) in first.items() if level not in counts]
    return rows.sparkSession.createDataFrame(result, RESULT)
