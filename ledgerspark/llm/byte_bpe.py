"""Byte-level BPE encoding and decoding of whole texts.

Each pre-token is looked up in two tiers. A minimal perfect hash over the
vocabulary resolves those that are a token themselves: every token has its own
slot and no slot is empty, so one probe and one comparison decide. The others
are merged: their bytes form a linked list, and a heap holds the neighbouring
pairs by rank, so that each merge costs the logarithm of the length.

Token ids are stored as packed little-endian unsigned 32-bit integers, a
quarter to a half of what an array column takes.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables

# Split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 600_000


class PerfectHash:
    """Minimal perfect hash of ``keys``: slots 0 to len(keys) - 1, all used.

    Keys fall into small buckets. Starting with the fullest bucket, each gets
    the first displacement that sends all its keys to free slots.
    """

    def __init__(self, keys: list[bytes]):
        self.size = len(keys)
        self.buckets = max(1, self.size // 3)
        members: list[list[tuple[int, int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_128_intdigest(key)
            members[h % self.buckets].append((i, (h >> 32) % self.size, (h >> 80) % (self.size - 1 or 1) + 1))
        self.shift = [0] * self.buckets
        self.slots = [-1] * self.size
        for b in sorted(range(self.buckets), key=lambda b: -len(members[b])):
            shift = 0
            while members[b]:
                places = {(base + shift * stride + shift // self.size) % self.size for _, base, stride in members[b]}
                if len(places) == len(members[b]) and all(self.slots[p] < 0 for p in places):
                    for i, base, stride in members[b]:
                        self.slots[(base + shift * stride + shift // self.size) % self.size] = i
                    break
                shift += 1
            self.shift[b] = shift

    def candidate(self, key: bytes) -> int:
        """Index of the only key that can equal ``key``."""
        h = xxhash.xxh3_128_intdigest(key)
        shift = self.shift[h % self.buckets]
        place = (h >> 32) % self.size + shift * ((h >> 80) % (self.size - 1 or 1) + 1) + shift // self.size
        return self.slots[place % self.size]


class Vocabulary:
    """Ranks of a vocabulary file: one token in base64 and its rank a line."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.tokens = [base64.b64decode(token) for token, _ in pairs]
        self.ids = [int(rank) for _, rank in pairs]
        self.hash = PerfectHash(self.tokens)

    def rank(self, token: bytes) -> int | None:
        i = self.hash.candidate(token)
        return self.ids[i] if self.tokens[i] == token else None


class Ranks(dict):
    """Ranks of the byte strings looked up so far, None for those that are no token."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, token: bytes) -> int | None:
        rank = self[token] = self.vocabulary.rank(token)
        return rank


# White space before a space: such a space doesn't start a pre-token of its own.
DOUBLE_SPACE = re.compile(r"\s ")


class Spaced(dict):
    """Packed ids of a space and the text up to the next one, as seen so far."""

    def __init__(self, encode, limit: int):
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        packed = self[word] = self.encode(word)
        return packed


class Encoder(dict):
    """Packed ids of the pre-tokens seen so far; a new one is encoded. When
    full it starts anew, which changes nothing but the time."""

    def __init__(self, vocabulary: Vocabulary, cached_words: int = CACHED_WORDS):
        self.limit = cached_words
        self.split = regex.compile(PATTERN).findall
        self.ranks = Ranks(vocabulary)
        self.spaced = Spaced(self.encode_spaced, cached_words)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        if len(self.ranks) >= self.limit:
            self.ranks.clear()
        text = word.encode()
        whole = self.ranks.vocabulary.rank(text)
        ids = [whole] if whole is not None else self.merge(text)
        packed = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode_spaced(self, word: str) -> bytes:
        """Packed ids of a space and ``word``. Plain letters are one pre-token."""
        return self[" " + word] if word.isascii() and word.isalpha() else self.encode_piece(" " + word)

    def merge(self, text: bytes) -> list[int]:
        """Ids of ``text``: always the pair of lowest rank, the leftmost first."""
        n, ranks = len(text), self.ranks
        end = [*range(1, n + 1)]  # of the part that starts here
        before = [*range(-1, n)]  # start of the part that ends here
        # The part that starts here and the next one, as rank * n + start; None if they don't merge.
        pairs = [None if (r := ranks[text[i : i + 2]]) is None else r * n + i for i in range(n - 1)]
        heap = [pair for pair in pairs if pair is not None]
        pairs.append(None)
        heapify(heap)
        while heap:
            pair = heappop(heap)
            left = pair % n
            if pairs[left] != pair:
                continue  # one of its parts has changed since
            middle = end[left]
            end[left] = stop = end[middle]
            before[stop] = left
            pairs[left] = pairs[middle] = None
            if stop < n and (r := ranks[text[left : end[stop]]]) is not None:
                pairs[left] = r * n + left
                heappush(heap, pairs[left])
            if left:
                first = before[left]
                pairs[first] = None
                if (r := ranks[text[first:stop]]) is not None:
                    pairs[first] = r * n + first
                    heappush(heap, pairs[first])
        ids, i = [], 0
        while i < n:
            ids.append(ranks[text[i : end[i]]])
            i = end[i]
        return ids

    def encode_piece(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if DOUBLE_SPACE.search(text):
            return self.encode_piece(text)
        # Every single space starts a piece that depends on nothing before it.
        first, *rest = text.split(" ")
        return self.encode_piece(first) + b"".join(map(self.spaced.__getitem__, rest))


class Decoder:
    """Bytes of packed token ids. An id outside the vocabulary is an error."""

    def __init__(self, vocabulary: Vocabulary):
        tokens = dict(zip(vocabulary.ids, vocabulary.tokens))
        self.tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.large_binary())

    def decode(self, packed: pd.Series) -> list[bytes]:
        """The bytes of several texts, looked up together."""
        ids = np.frombuffer(b"".join(packed), "<u4")
        if not len(ids):
            return [b""] * len(packed)
        found = self.tokens.take(pa.array(ids))
        if found.null_count:
            raise ValueError("a token id is outside the vocabulary")
        _, offsets, content = found.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, packed)]) // 4].tolist()
        return [content[a:b].to_pybytes() for a, b in pairwise(ends)]


def load_vocabulary(spark: SparkSession, path: str):
    """Read a rank file on the driver, build its perfect hash once, and ship
    both to the tasks; their size depends on the vocabulary only."""
    with open(path, "rb") as file:
        content = file.read()
    return spark.sparkContext.broadcast(Vocabulary(content))


def with_token_ids(docs: DataFrame, vocabulary, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of each whole ``text`` (binary).

    Null and empty texts have no ids (an empty value). Special tokens are
    ordinary text. ``vocabulary`` comes from :func:`load_vocabulary`.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(vocabulary.value)
        for texts in batches:
            yield texts.map(encoder.encode)

    return docs.withColumn(into, encoded(F.coalesce(F.col(text), F.lit(""))))


def with_decoded(rows: DataFrame, vocabulary, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that packed token ids stand for. Null ids give
    no bytes; an id outside the vocabulary is an error."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = Decoder(vocabulary.value)
        for packed in batches:
            yield pd.Series(decoder.decode(packed), dtype=object)

    return rows.withColumn(into, decoded(F.coalesce(F.col(ids), F.lit(b""))))


def with_round_trip(docs: DataFrame, vocabulary, text: str = "text", cached_words: int = CACHED_WORDS) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded`` as the two functions above
    give them, made in one pass. ``cached_words`` bounds the memory of a task,
    about 500 bytes a word; fewer words cost time, never results. Columns of ``docs``
    that have these names are replaced."""

    @F.pandas_udf("token_ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder, decoder = Encoder(vocabulary.value, cached_words), Decoder(vocabulary.value)
        for texts in batches:
            packed = texts.map(encoder.encode)
            yield pd.DataFrame({"token_ids": packed, "decoded": decoder.decode(packed)})

    # A generator keeps the optimizer from running the function once per field.
    return docs.drop("token_ids", "decoded").select("*", F.inline(F.array(both(F.coalesce(F.col(text), F.lit(""))))))


def document_token_ids(spark: SparkSession, root: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every whole document, decode the ids again, and return digests
    of both, so that two runs or two encoders can be compared row by row."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = load_vocabulary(spark, path)
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return with_round_trip(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
