"""URL filter: rules by host and path, and a character language-model ratio for the rest.

URLs that the rules decide train two smoothed Markov models of variable order,
one of accepted and one of rejected URLs. Every other URL gets the difference
of its log-likelihoods under both, divided by its length, and is blocked beyond
a threshold calibrated on decided URLs that the models did not see.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from returnlens.sources.store import materialize

ORDER = 4  # characters of context; each shorter context smooths the next longer one
CHARACTERS = 64.0  # a character without any context has this chance to be a given one
STRENGTH = 3.0  # weight of the shorter context's estimate, in observations
STEP = 0.02  # the threshold is searched on a grid of scores from -LIMIT to LIMIT
LIMIT = 10.0


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` -> allow or block) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _sequences(urls: DataFrame) -> DataFrame:
    """``urls`` with a row per character of host and path: ``chars``, the ORDER characters before it and itself."""
    text = F.concat("host", "path")
    signs = F.concat(F.array_repeat(F.lit("\x02"), ORDER), F.split(text, "(?s)(?<=.)(?=.)"))
    chars = F.transform(F.sequence(F.lit(ORDER), F.size("signs") - 1), lambda at: F.concat(
        *(F.get(F.col("signs"), at - k) for k in range(ORDER, -1, -1))))
    return urls.filter(F.length(text) > 0).withColumn("signs", signs).withColumn("chars", F.explode(chars)).drop("signs")


def _parts(with_total: bool) -> Column:
    """What the model counts of ``chars``, a row each: every context with the character that follows, and without it."""
    context = [F.substring("chars", ORDER + 1 - k, k) for k in range(ORDER + 1)]
    followed = [F.struct(c.alias("context"), F.substring("chars", ORDER + 1, 1).alias("following")) for c in context]
    alone = [F.struct(c.alias("context"), F.lit("").alias("following")) for c in context[0 if with_total else 1:]]
    return F.inline(F.array(*followed, *alone))


def markov_counts(urls: DataFrame) -> DataFrame:
    """(context, following, accepted, rejected): how often a character follows a context in URLs of either kind.

    ``urls`` has host, path and rejected (boolean). Contexts have 0 to ORDER
    characters. A row with an empty ``following`` has the context's total.
    """
    seen = _sequences(urls).groupBy("chars").agg(
        F.count_if(~F.col("rejected")).alias("accepted"), F.count_if("rejected").alias("rejected"))
    return seen.select(_parts(with_total=True), "accepted", "rejected").groupBy("context", "following").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))


def _ratios(chars: DataFrame, model: DataFrame) -> DataFrame:
    """(chars, ratio) for distinct ``chars``: the last character's log-likelihood ratio, rejected over accepted."""
    def count(kind: str, length: int, followed: bool) -> Column:
        fits = (F.length("context") == length) & ((F.col("following") != "") == followed)
        return F.coalesce(F.max(F.when(fits, F.col(kind))), F.lit(0))

    def chance(kind: str) -> Column:
        # Every sequence needs the total of all characters: it is looked up once, not joined.
        total = F.coalesce(model.filter("context = '' and following = ''").select(kind).scalar(), F.lit(0))
        estimate = F.lit(1 / CHARACTERS)
        for k in range(ORDER + 1):
            estimate = ((F.col(f"{kind}_{k}") + STRENGTH * estimate)
                        / ((F.col(f"{kind}_{k}_all") if k else total) + STRENGTH))
        return estimate

    kinds = ("accepted", "rejected")
    counts = [count(kind, k, True).alias(f"{kind}_{k}") for kind in kinds for k in range(ORDER + 1)]
    totals = [count(kind, k, False).alias(f"{kind}_{k}_all") for kind in kinds for k in range(1, ORDER + 1)]
    found = chars.select("chars", _parts(with_total=False)).join(
        model.hint("merge"), ["context", "following"], "left")
    return found.groupBy("chars").agg(*counts, *totals).select("chars", F.ln(chance("rejected") / chance("accepted")).alias("ratio"))


def log_ratios(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(row, score) for ``urls`` (row, host, path): mean log-likelihood ratio per character, rejected over accepted.

    URLs with an empty host and path have no row. Each distinct sequence of
    characters is looked up in ``model`` once, however many URLs share it.
    """
    steps = _sequences(urls).select("row", "chars")
    ratios = materialize(_ratios(steps.select("chars").distinct(), model), "url_ratios")
    # Both tables grow with the input and are never broadcast. Rounding hides the order of summation.
    return steps.join(ratios.hint("merge"), "chars").groupBy("row").agg(F.round(F.avg("ratio"), 12).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float | None:
    """The score beyond which blocking best separates ``scored`` (score, rejected).

    That is where the mean of both hit rates is highest, midway to the next
    score; None if the scores do not separate the two kinds.
    """
    grid = F.round(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), "score")) / STEP).cast("int")
    bins = scored.filter("score is not null").groupBy(grid.alias("bin")).agg(
        F.count_if("rejected").alias("r"), F.count_if(~F.col("rejected")).alias("a"))
    up_to, everyone = Window.orderBy("bin"), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    gain = (F.try_divide(F.sum("a").over(up_to), F.sum("a").over(everyone))
            - F.try_divide(F.sum("r").over(up_to), F.sum("r").over(everyone)))
    middle = (F.col("bin") + F.lead("bin", 1).over(up_to)) / 2 * STEP
    best = bins.select("bin", middle.alias("middle"), gain.alias("gain")).filter("gain > 0").orderBy(F.desc("gain"), "bin").first()
    return best["middle"] if best else None


def filter_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, score, verdict (allow or block).

    A URL that no rule fits is blocked if its score exceeds the calibrated
    threshold. URLs without host and path are allowed, as are all others where
    the rules decide only one way or not at all.
    """
    urls = pages.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    urls = materialize(urls.withColumns({
        "row": F.monotonically_increasing_id(), "rule": matching_rule(F.col("host"), F.col("path"), rules)}), "urls")
    blocking = [rule for rule, verdict in rules.items() if verdict == "block"]
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    decided = urls.filter("rule is not null").withColumn("rejected", F.col("rule").isin(blocking))
    model = materialize(markov_counts(decided.filter(~held_out).select("host", "path", "rejected")), "url_model")
    scores = materialize(log_ratios(urls.filter(F.col("rule").isNull() | held_out).select("row", "host", "path"), model), "url_scores")
    threshold = calibrated_threshold(decided.filter(held_out).join(scores, "row"))
    by_model = F.when(F.col("score") > F.lit(threshold), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isin(blocking), "block").when(F.col("rule").isNotNull(), "allow").otherwise(by_model)
    return urls.join(scores, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", "score", verdict.alias("verdict"))
