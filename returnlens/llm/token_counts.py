"""Token counts of whole texts under a byte-level BPE vocabulary, without producing tokens.

A piece of text starts as a linked list of bytes. A heap holds its neighbouring
pairs by merge rank; the lowest is merged again and again until none is left.
Each merge makes the list one symbol shorter, so the count is the number of
bytes minus the number of merges. Repeated pieces are counted once per worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnlens.llm.bpe_codec import byte_alphabet

CACHED_PIECES = 1_000_000
BLANK = r"\x09-\x0D\x20\x85\p{Z}"


class TokenCounter(dict):
    """Maps a piece of text to its number of tokens; ``count`` adds them up for a whole text."""

    #: The format's split: contractions, then letters, digits or other signs with one leading blank, then blanks.
    PIECES = regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{BLANK}\p{{L}}\p{{N}}]+|[{BLANK}]+(?![^{BLANK}])|[{BLANK}]+")

    def __init__(self, vocabulary_json: str):
        super().__init__()
        spec = json.loads(vocabulary_json)
        ids = spec["model"]["vocab"]
        self.bytes = [ids[c] for c in byte_alphabet()]
        self.merges: dict[tuple[int, int], int] = {}
        self.results: list[int] = []
        for merge in spec["model"]["merges"]:
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left], ids[right]] = len(self.results)
            self.results.append(ids[left + right])
        self.special = {t["content"] for t in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))))

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED_PIECES:
            self.clear()
        symbols = [self.bytes[b] for b in piece.encode("utf-8", "replace")]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        rank_of = self.merges.get
        heap = [(rank, at, pair) for at, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                if (rank := rank_of(pair)) is not None]
        heapify(heap)
        count = end
        while heap:
            rank, at, pair = heappop(heap)
            right = after[at]
            if right == end or (symbols[at], symbols[right]) != pair:
                continue  # one of the two was merged meanwhile
            symbols[at], symbols[right] = self.results[rank], -1
            count -= 1
            follower, leader = after[right], before[at]
            after[at] = follower
            if follower != end:
                before[follower] = at
                if (rank := rank_of(pair := (symbols[at], symbols[follower]))) is not None:
                    heappush(heap, (rank, at, pair))
            if leader >= 0 and (rank := rank_of(pair := (symbols[leader], symbols[at]))) is not None:
                heappush(heap, (rank, leader, pair))
        self[piece] = count
        return count

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written out in it counts as one."""
        if not any(s in text for s in self.special):
            return sum(map(self.__getitem__, self.PIECES.findall(text)))
        parts = self.cut.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.PIECES.findall(p))) for p in parts)


@lru_cache(maxsize=1)
def _counter(vocabulary_json: str) -> TokenCounter:
    """Kept by a Python worker from task to task."""
    return TokenCounter(vocabulary_json)


def token_counts(docs: DataFrame, vocabulary_file: str, limit: int, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    A null text counts as empty and has no tokens. ``vocabulary_file`` is read
    once by the driver and sent to the workers.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(map(counter.count, texts), pa.int64())],
                names=["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    counted = source.mapInArrow(run, f"id {kind}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
