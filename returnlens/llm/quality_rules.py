"""Quality rules kept as a ledger: measurements and one failure bit per rule, with policies applied later.

Every rule is evaluated once per document. A policy is a versioned set of rules,
a bit mask; which documents it keeps, and what each rule adds to it, follow from
the stored bits without reading a text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

# Rule name -> condition under which a document fails it, over the measurements of ``measure``.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "shouting": "100 * n_upper > 70 * n_letters",
}

# Versions of the policy; a document passes one if it fails none of its rules.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "many_symbols", "repeated_lines", "odd_word_length"),
    "v2": tuple(RULES),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of ``rules``; a rule's bit is its place in ``RULES``."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in ``words``.

    Each window is written with its place at the end and the windows are sorted,
    so that equal ones are neighbours: n log n steps for a text of any length.
    """
    digits = 9

    def covered(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.concat_ws(
            " ", F.get(w, i), F.get(w, i + 1), F.get(w, i + 2), F.lpad(i.cast("string"), digits, "0")))
        return _let(F.sort_array(windows), repeated)

    def repeated(ordered: Column) -> Column:
        text = lambda i: F.substring_index(F.get(ordered, i), " ", 3)
        twice = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1),
                         lambda i: (text(i) == text(i + 1)).eqNullSafe(True) | (text(i) == text(i - 1)).eqNullSafe(True))
        places = F.transform(twice, lambda i: F.substring_index(F.get(ordered, i), " ", -1).cast("int"))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(words, covered))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements of every whole text, one row per row of ``docs``; a null text has no words and no lines.

    n_words and word_chars count words and the characters in them, n_symbols the
    characters ``#*$%&|<>``, n_lines the lines that hold a word, n_dup_lines those
    equal to an earlier one, n_repeat_words the words in repeated three-word windows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.rlike(line, F.lit(WORD)))
    parts = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeat_words(F.col("words")),
        "n_letters": F.regexp_count("text", F.lit(r"\p{L}")),
        "n_upper": F.regexp_count("text", F.lit(r"\p{Lu}")),
    }
    return parts.select(F.col("id").alias(id_col), *(c.cast("bigint").alias(name) for name, c in counts.items()))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The measurements with ``failures``, one bit for each rule that the document fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measure(docs, id_col, text_col).withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: str, failures: str = "failures") -> Column:
    """Whether a row of the ledger passes a version of the policy."""
    return F.col(failures).bitwiseAND(policy_mask(POLICIES[policy])) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: failed, and only_this (documents that it alone rejects, kept without it)."""
    mask = policy_mask(POLICIES[policy])
    patterns = entries.groupBy(F.col("failures").bitwiseAND(mask).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("bigint").alias("bit"))
                                for r in POLICIES[policy])))
    return patterns.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count"))), F.lit(0)).alias("only_this"))
