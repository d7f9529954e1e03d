"""Token counts of whole texts through a compiled finite-state tokenizer.

The merges of a byte-level BPE vocabulary are compiled, on demand, into a
deterministic transducer. It reads one byte per step, and every transition is
annotated with the change in the number of emitted tokens. A text's token
count is then a walk over transitions; no merge loop runs per text.

A state holds all that later bytes can depend on. The last token that can end
at a later byte starts at a position from which the bytes so far still begin
some vocabulary token. For each such position the state keeps the token that
ended there and how many tokens had been emitted by then. A token may follow
another only if the pair, encoded as one string, yields exactly that pair.

Texts are cut into chunks. A chunk's state map says what it does to any state
it is entered in: a piece that depends on the entry state, a number of tokens
that does not, and a piece left open for what follows. Maps compose
associatively, so a text's maps are folded by a balanced prefix scan.
"""

from __future__ import annotations

import json
import os
import re
from itertools import pairwise

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables

CHUNK_CHARS = 1 << 16
MAX_STATES = 300_000
MAX_WORDS = 1_200_000

# White space as the Unicode property White_Space lists it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pre-token pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Where white space follows other text a pre-token always ends, whatever came before.
FIRST_BREAK = regex.compile(rf"(?<=[^{SPACE}])[{SPACE}]")
# White space before a space: such a space doesn't start a pre-token of its own.
DOUBLE_SPACE = re.compile(rf"[{SPACE}] ")
LAST_BREAK = regex.compile(rf"(?r)(?<=[^{SPACE}])[{SPACE}]")


def byte_letters() -> dict[str, int]:
    """Printable stand-ins of byte-level vocabularies, and the bytes they mean:
    printable Latin-1 characters mean themselves, the other bytes follow from
    U+0100 on in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordCounts(dict):
    """Counts of the pre-tokens seen so far; a new one is read by ``walk``."""

    def __init__(self, walk):
        self.walk = walk

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        count = self[word] = self.walk(word)
        return count


class CountingTransducer:
    """Token counts for one vocabulary: ``count(text)``.

    ``vocabulary`` is the content of a byte-level BPE ``tokenizer.json``.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self.made = {a + b: (i, a, b) for (a, b), i in self.rank.items()}
        # Every token has one merge, which comes after those of its parts.
        self.in_order = len(self.made) == len(self.rank) and all(
            self.made.get(part, (-1,))[0] < i for i, *parts in self.made.values() for part in parts
        )
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.tokens = {raw(t) for t in spec["model"]["vocab"] if t not in set(special)}
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.reset()
        self.words = WordCounts(self.count_word)
        self.spaced = WordCounts(self.count_spaced)

    def reset(self) -> None:
        """Forget compiled states; they are compiled again when needed."""
        start = (b"", ((0, None, 0),))
        self.numbers = {start: 0}
        self.states = [start]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]
        self.follows: dict[tuple[bytes | None, bytes], bool] = {}

    def merged(self, text: bytes) -> list[bytes]:
        """Plain merge loop, for vocabularies whose merges are out of order."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in pairwise(parts)]
            lowest = min(ranks)
            if lowest == len(self.rank):
                break
            best = ranks.index(lowest)
            parts[best : best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge joins two neighbouring tokens while they are built.

        Undoes the merges that made them, latest first. The pieces that meet at
        the border join if their own merge comes before the one that took them
        into their token; of equal merges the leftmost comes first."""
        left_until = right_until = len(self.rank)
        while True:
            joined = self.rank.get((left, right), len(self.rank))
            if joined < left_until and joined <= right_until:
                return False
            left_merge, right_merge = self.made.get(left), self.made.get(right)
            if left_merge and (not right_merge or left_merge[0] > right_merge[0]):
                left_until, _, left = left_merge
            elif right_merge:
                right_until, right, _ = right_merge
            else:
                return True

    def may_follow(self, before: bytes | None, token: bytes) -> bool:
        known = self.follows.get((before, token))
        if known is None:
            if self.in_order:
                known = before is None or self.stay_apart(before, token)
            else:
                pair = [token] if before is None else [before, token]
                known = self.merged(b"".join(pair)) == pair
            self.follows[before, token] = known
        return known

    def compile_step(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition of ``state`` on ``byte``: next state and the
        change in emitted tokens."""
        open_text, opened = self.states[state]
        text = open_text + bytes([byte])
        last = emitted = None
        kept = []
        for position in opened:
            start, before, count = position
            token = text[start:]
            if last is None and token in self.tokens and self.may_follow(before, token):
                last, emitted = token, count + 1
            if token in self.beginnings:
                kept.append(position)
        first = kept[0][0] if kept else len(text)
        ends = [(start - first, before, count - emitted) for start, before, count in kept]
        key = (text[first:], (*ends, (len(text) - first, last, 0)))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        step = self.steps[state][byte] = (self.numbers[key], emitted)
        return step

    def count_word(self, word: str) -> int:
        """Tokens of one pre-token."""
        if len(self.states) > MAX_STATES:
            self.reset()
        steps = self.steps
        state = total = 0
        for byte in word.encode("utf-8", "surrogatepass"):
            try:
                state, emitted = steps[state][byte]
            except KeyError:
                state, emitted = self.compile_step(state, byte)
            total += emitted
        return total

    def count_piece(self, text: str) -> int:
        """Tokens of text that starts and ends at sure boundaries."""
        parts = self.special.split(text) if self.special else [text]
        total = len(parts) // 2  # split() returns every special token as an odd part
        count = self.words.__getitem__
        for part in parts[::2]:
            total += sum(map(count, SPLIT.findall(part)))
        return total

    def count_spaced(self, word: str) -> int:
        """Tokens of a word and the single space before it."""
        if word.isalpha():
            return self.count_word(" " + word)
        if word[:-1].isalpha() and word[-1] in ".,":
            return self.spaced[word[:-1]] + self.words[word[-1]]
        return self.count_piece(" " + word)

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(piece that depends on the entry state, tokens in between, open
        piece). Without a sure boundary the whole chunk depends on the entry
        state, and the count is None."""
        first = FIRST_BREAK.search(chunk)
        if not first:
            return chunk, None, ""
        start, end = first.start(), LAST_BREAK.search(chunk).start()
        return chunk[:start], self.count_piece(chunk[start:end]), chunk[end:]

    def compose(self, a: tuple, b: tuple) -> tuple:
        """State map of two neighbouring chunks together."""
        if a[1] is None or b[1] is None:
            joined = (a[0] if a[1] is None else a[2]) + b[0]
            again = self.state_map(joined)
            if a[1] is None and b[1] is None:
                return again
            if a[1] is None:
                return (again[0], b[1], b[2]) if again[1] is None else (again[0], again[1] + self.count_piece(again[2]) + b[1], b[2])
            if again[1] is None:
                return a[0], a[1], joined
            return a[0], a[1] + self.count_piece(again[0]) + again[1], again[2]
        return a[0], a[1] + self.count_piece(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text."""
        if len(text) <= chunk_chars:
            if DOUBLE_SPACE.search(text):
                return self.count_piece(text)
            # Every single space starts a piece that depends on nothing before it.
            first, *rest = text.split(" ")
            return self.count_piece(first) + sum(map(self.spaced.__getitem__, rest))
        maps = [self.state_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i : i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        head, inner, tail = maps[0]
        return self.count_piece(head) + (0 if inner is None else inner + self.count_piece(tail))


_compiled: dict[int, CountingTransducer] = {}


def compiled(number: int, shipped: Broadcast) -> CountingTransducer:
    """This worker's transducer for a shipped vocabulary. A function of the
    module, so that later tasks find what earlier ones compiled; a nested
    function would bring its own empty copy of ``_compiled`` to every task."""
    if number not in _compiled:
        _compiled.clear()
        _compiled[number] = CountingTransducer(shipped.value)
    return _compiled[number]


def with_token_counts(docs: DataFrame, vocabulary_path: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole ``text`` (long).

    Null and empty texts have 0 tokens. ``vocabulary_path`` names a byte-level
    BPE ``tokenizer.json``; its special tokens count as one token where a text
    contains them. The file is read here and shipped to the tasks (its size
    does not depend on the data); each Python worker compiles it once. An
    existing column named ``into`` is replaced; other columns pass through.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shipped = docs.sparkSession.sparkContext.broadcast(file.read())
    number = hash(shipped.value)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(compiled(number, shipped).count).astype("int64")

    return docs.withColumn(into, counted(F.coalesce(F.col(text), F.lit(""))))


def document_token_counts(spark: SparkSession, root: str, limit: int = 1024, vocabulary_path: str | None = None) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, and whether it has over ``limit`` tokens."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return with_token_counts(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
