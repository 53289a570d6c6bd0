"""Byte-pair encoding and decoding of whole texts with a word-level BPE vocabulary.

The distinct new words of a batch are put into a trie, so that words with a
common beginning share its nodes. A depth-first walk finds for every node the
last token of the encoding of the path to it. That token is enough: an encoding
is valid exactly when each pair of neighbouring tokens would also be produced
from the pair's own characters, so the tokens before the last one are those of
the node where it begins. Every shared beginning is thus encoded once.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_RUNS = 800_000  # runs of characters between blanks whose encodings a worker remembers
CACHED_PAIRS = 1_000_000
NO_MERGE = 1 << 60


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte.

    Visible Latin-1 characters stand for themselves, the others for the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordCodec:
    """Encoder and decoder for one vocabulary file (JSON, BPE with word ends).

    The file's text rules are part of the format: special tokens are cut out of
    the raw text first; the rest is composed (NFC), lower-cased character by
    character and split into contractions, letter runs, single digits and runs
    of other signs.
    """

    PIECES = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\x09-\x0D\x20\x85\p{Z}\p{L}\p{N}]+")

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.bytes = dict(enumerate(byte_alphabet()))
        self._index_endings()
        self.stay: dict[tuple[int, int], bool] = {}
        self.known_moves: dict[tuple[int, str], int] = {}
        self.runs: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _index_endings(self) -> None:
        """For every beginning of a token (a state): its continuations, its longest proper ending that begins
        a token too, and the longest token that it ends in; for every token: its size and the next shorter one."""
        self.moves: dict[tuple[int, str], int] = {}
        level, count, whole = {0: 0}, 1, {}
        spelled = {number: self._symbols(token) for token, number in self.ids.items()}
        for number, symbols in spelled.items():
            state = 0
            for symbol in symbols:
                following = self.moves.setdefault((state, symbol), count)
                if following == count:
                    level[count], count = level[state] + 1, count + 1
                state = following
            whole[state] = number
        self.shorter_state, self.longest = [0] * count, [-1] * count
        self.size, self.shorter = [0] * (max(self.ids.values()) + 1), [-1] * (max(self.ids.values()) + 1)
        for (state, symbol), following in sorted(self.moves.items(), key=lambda move: level[move[1]]):
            ending = self._follow(self.shorter_state[state], symbol) if state else 0
            self.shorter_state[following] = ending
            self.longest[following] = whole.get(following, self.longest[ending])
            if following in whole:
                self.size[whole[following]] = level[following]
                self.shorter[whole[following]] = self.longest[ending]

    def _follow(self, state: int, symbol: str) -> int:
        """The longest ending of ``state`` and ``symbol`` that begins a token."""
        while (found := self.moves.get((state, symbol))) is None and state:
            state = self.shorter_state[state]
        return found or 0

    def _symbols(self, token: str) -> list[str]:
        plain = token.removesuffix(self.end)
        return [*plain[:-1], plain[-1] + token[len(plain):]]

    def _stays(self, left: int, right: int) -> bool:
        """Whether merging the pair's characters from scratch gives these two tokens again."""
        if (left, right) in self.stay:
            return self.stay[left, right]
        pair = [self.tokens[left], self.tokens[right]]
        parts = self._symbols(pair[0]) + self._symbols(pair[1])
        while len(parts) > 1:
            ranks = [self.ranks.get(p, NO_MERGE) for p in pairwise(parts)]
            best = min(ranks)
            if best == NO_MERGE:
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(self.stay) >= CACHED_PAIRS:
            self.stay.clear()
        self.stay[left, right] = parts == pair
        return parts == pair

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Encode distinct words together, each shared beginning once."""
        trie: dict = {}
        for word in words:
            node = trie
            plain = word if word.isascii() and word.isalnum() else \
                "".join(map(self.bytes.__getitem__, word.encode("utf-8", "replace")))
            for char in plain[:-1]:
                node = node.setdefault(char, {})
            node[plain[-1] + self.end] = word
        encoded, states, lasts = {}, [0], [-1]  # by depth: the state and the last token after so many symbols
        stack = [(0, symbol, node) for symbol, node in trie.items()]
        while stack:
            depth, symbol, node = stack.pop()
            if depth + 1 < len(states):
                del states[depth + 1:], lasts[depth + 1:]
            state = self.known_moves.get((states[depth], symbol))
            if state is None:
                state = self.known_moves[states[depth], symbol] = self._follow(states[depth], symbol)
            depth += 1
            token = self.longest[state]
            while (begin := depth - self.size[token]) and not (
                    self.stay.get((lasts[begin], token)) or self._stays(lasts[begin], token)):
                token = self.shorter[token]
            states.append(state)
            lasts.append(token)
            if type(node) is dict:
                for step in node.items():
                    stack.append((depth, *step))
            else:
                ids = [token]
                while begin:
                    ids.append(lasts[begin])
                    begin -= self.size[lasts[begin]]
                encoded[node] = struct.pack(f"<{len(ids)}I", *reversed(ids))
        return encoded

    def _runs(self, text: str) -> list[str]:
        """The text's rules applied, cut at white space; no word reaches over it."""
        # Each character is lower-cased by itself: a capital sigma never becomes the form for word ends.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return [text] if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()  # signs here, blanks to split()

    def split(self, text: str) -> list[str]:
        """The runs of a text between white space, special tokens by themselves."""
        if not any(s in text for s in self.special):
            return self._runs(text)
        return [w for part in self.cut.split(text) for w in ([part] if part in self.special else self._runs(part))]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """For each text its token ids as little-endian unsigned 32-bit integers."""
        split = [self.split(t) for t in texts]
        if len(self.runs) > CACHED_RUNS:
            self.runs.clear()
            self.words.clear()
            self.known_moves.clear()
        new = {run: self.PIECES.findall(run) for run in set().union(*split) - self.runs.keys() - self.special.keys()}
        self.words |= self.encode_words(set(chain.from_iterable(new.values())) - self.words.keys())
        self.runs |= {run: b"".join(map(self.words.__getitem__, pieces)) for run, pieces in new.items()}
        self.runs |= {token: struct.pack("<I", number) for token, number in self.special.items()}
        return [b"".join(map(self.runs.__getitem__, runs)) for runs in split]

    def forget(self) -> None:
        """Free what was remembered from texts; the vocabulary stays."""
        for remembered in (self.runs, self.words, self.known_moves, self.stay):
            remembered.clear()

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids joined by blanks, word ends and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def _codec(vocabulary_json: str) -> WordCodec:
    """Kept by a Python worker from task to task, without what it remembers from texts: later jobs need the memory."""
    return WordCodec(vocabulary_json)


def encode_decode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens, ids (packed, little-endian unsigned 32 bits), decoded text, digests.

    ``ids_sha256`` and ``decoded_sha256`` are lowercase hex. A null text counts
    as empty; an empty text has no tokens and decodes to an empty text. Special
    tokens written out in a text become those tokens. ``vocabulary_file`` is
    read once by the driver and sent to the workers.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                encoded = codec.encode_batch([t or "" for t in part.column("text").to_pylist()])
                decoded = [codec.decode(ids) for ids in encoded]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(e) // 4 for e in encoded], pa.int64()),
                     pa.array(encoded, pa.binary()), pa.array(decoded, pa.string()),
                     pa.array([hashlib.sha256(e).hexdigest() for e in encoded], pa.string()),
                     pa.array([hashlib.sha256(d.encode()).hexdigest() for d in decoded], pa.string())],
                    names=["id", "n_tokens", "ids", "decoded", "ids_sha256", "decoded_sha256"])
        codec.forget()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_tokens bigint, ids binary, decoded string, "
                                  "ids_sha256 string, decoded_sha256 string").withColumnRenamed("id", id_col)
