"""Log-probabilities of whole texts under a log-bilinear language model.

Tokens are words (A-Z in lower case) and one end per text. Every frequent word
has vectors of its own; rarer words share those of their last letters. A word
as context, one or two places before, predicts a vector, and the product with
the vector of each possible next word says how much likelier than usual it is.
The two places are mixed with fixed weights, so that both can be normalised
exactly and the probabilities of all words sum to 1. Among rarer words with the
same last letters, each has its share of their occurrences.

The vectors are trained in numpy by noise-contrastive estimation: told to tell
the words that follow a context in the corpus from words drawn by frequency
alone. Every partition of the training texts goes through a third of its words
in batches, then Spark averages what the partitions learned, each word's vector
weighted by how often a partition saw it, and the next third begins from there.
So every word of the training texts is learned from once.

Word counts cover the whole corpus and are never gathered in one place. Words
with at least one millionth of all tokens, of which there can be no more than a
million, are shipped to the tasks; the others meet their counts in a join.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables
from ledgerspark.llm.shingles import MARKS, mixed, words

FREQUENT_SHARE = 1_000_000
# Words with at least this share of all tokens have vectors of their own.
OWN_SHARE = 20_000
ENDINGS = 2039  # Vectors for rarer words, dealt by a hash of their last letters.
RANK = 24
ROUNDS = 3
BATCH = 2048
NOISE = 64
TASK_TOKENS = 500_000  # A task learns from at least so many words, so that averages are of vectors that have moved.
UNIT_BLOCK = 1024  # Units whose vectors travel together.
RATE = 0.15
LAST_WEIGHT = 0.55
CACHED_WORDS = 400_000
PART_BYTES = 12_000_000
END = b""


def ending(word: bytes) -> int:
    """Number of a word's last three bytes without punctuation; 0 for the end of a text."""
    return 0 if word == END else 1 + int.from_bytes(word.strip(MARKS)[-3:], "big")


def find(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``hashes``, -1 where they are missing."""
    if not len(hashes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
    return np.where(hashes[at] == wanted, at, -1)


class Words(dict):
    """Places of the words seen so far; hashes and endings by place.

    ``own`` holds the hashes of the words with vectors of their own, in order."""

    def __init__(self, own: np.ndarray | None = None):
        self.own = np.zeros(0, np.int64) if own is None else own
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.hashes, self.endings, self.numbers = array("q"), array("q"), np.zeros(0, np.uint16)

    def __missing__(self, word: bytes) -> int:
        place = self[word] = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word) - (1 << 63))
        self.endings.append(ending(word))
        return place

    def units(self) -> np.ndarray:
        """Number of each word's vectors: 0 for the end of a text, then those of
        endings, then those of single words."""
        done = len(self.numbers)
        if done < len(self):
            endings, own = np.array(self.endings[done:]), find(self.own, np.array(self.hashes[done:]))
            new = np.where(own >= 0, 1 + ENDINGS + own, 1 + endings % ENDINGS)
            self.numbers = np.concatenate([self.numbers, np.where(endings == 0, 0, new).astype(np.uint16)])
        return self.numbers


def places(texts: list[bytes | None], known: Words) -> tuple[np.ndarray, np.ndarray]:
    """(places of all tokens, tokens per text)."""
    split = [[*words(t), END] for t in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, int(sizes.sum())), sizes


def contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two places before each of whole texts in a row; before
    a text stands the end of another."""
    last = np.concatenate([units[:0], [0], units[:-1]]).astype(units.dtype)[: len(units)]
    before = np.concatenate([[0], last[:-1]]).astype(units.dtype)[: len(units)]
    return last, np.where(last == 0, 0, before).astype(units.dtype)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, ending, n): words of a partition with their counts."""
    known, total = Words(), np.zeros(0, np.int64)

    def out() -> pa.RecordBatch:
        arrays = [pa.array(np.array(known.hashes)), pa.array(np.array(known.endings)), pa.array(total)]
        return pa.RecordBatch.from_arrays(arrays, names=["word", "ending", "n"])

    for texts in tables.text_parts(batches, PART_BYTES):
        found = np.bincount(places(texts.column("text").to_pylist(), known)[0], minlength=len(known))
        found[: len(total)] += total
        total = found
        if len(known) > CACHED_WORDS:
            yield out()
            known.clear()
            total = np.zeros(0, np.int64)
    if len(known):
        yield out()


def _sequences(own: np.ndarray):
    """The units of all tokens of a partition, two bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Words(own)
        for texts in tables.text_parts(batches, PART_BYTES):
            tokens, _ = places(texts.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_arrays([pa.array([known.units()[tokens].astype("<u2").tobytes()], pa.binary())], names=["units"])
            if len(known) > CACHED_WORDS:
                known.clear()

    return run


def grouped(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order that puts equal units together, where each group starts, the distinct units)."""
    order = np.argsort(units, kind="stable")
    ordered = units[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order, starts, ordered[starts]


@dataclass
class Vectors:
    """Vectors of all units in three roles: context one place before, context
    two places before, and target. ``squares`` are the sums of squared gradients
    that set each vector's step width."""

    values: np.ndarray  # role, unit, RANK
    squares: np.ndarray  # role, unit

    @classmethod
    def start(cls, units: int) -> Vectors:
        """Targets of zero: at first, context says nothing."""
        values = np.random.default_rng(11).normal(0, 0.25, (3, units, RANK)).astype(np.float32)
        values[2] = 0
        return cls(values, np.full((3, units), 1e-3, np.float32))

    def step(self, role: int, units: np.ndarray, gradient: np.ndarray) -> None:
        """Move the vectors of the distinct ``units`` along their gradients."""
        self.squares[role, units] += np.einsum("ij,ij->i", gradient, gradient) / RANK
        self.values[role, units] += RATE * gradient / np.sqrt(self.squares[role, units])[:, None]

    def learn(self, units: np.ndarray, around: list[np.ndarray], noise: np.ndarray) -> None:
        """One batch of noise-contrastive estimation: raise the products of each
        token with its contexts ``around``, lower those of the ``noise`` units, which were
        drawn by frequency. All tokens share the noise, so equal contexts meet it once,
        with the weight of their number."""
        odds = np.float32(math.log(len(noise)))
        real, unreal = self.values[2].take(units, axis=0), self.values[2].take(noise, axis=0)
        up, down = np.zeros_like(real), np.zeros_like(unreal)
        for role, context in enumerate(around):
            order, starts, distinct = grouped(context)
            n = np.diff(starts, append=len(order))
            given = self.values[role, distinct]
            fooled = n[:, None].astype(np.float32) / (1 + np.exp(odds - given @ unreal.T))
            each, after = np.repeat(given, n, axis=0), real.take(order, axis=0)
            missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", each, after) - odds))[:, None]
            up += (missed * each).take(np.argsort(order), axis=0)
            down -= fooled.T @ given
            self.step(role, distinct, np.add.reduceat(missed * after, starts, axis=0) - fooled @ unreal)
        order, starts, distinct = grouped(np.concatenate([units, noise]))
        self.step(2, distinct, np.add.reduceat(np.concatenate([up, down]).take(order, axis=0), starts, axis=0))

    def normalisers(self, share: np.ndarray) -> np.ndarray:
        """Per context role and unit, the log of the sum over all units of their
        share times e to the product."""
        found, weights = np.zeros(self.squares[:2].shape), share.astype(np.float32)
        for role in range(2):
            for start in range(0, found.shape[1], 1024):
                found[role, start : start + 1024] = np.log(np.exp(self.values[role, start : start + 1024] @ self.values[2].T) @ weights)
        return found


def _round(number: int, vectors: Vectors, share: np.ndarray):
    """What a partition learns from one part of its tokens: per block of units, the
    ``units`` that it saw, how often, and their vectors and squares in all roles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random, edges = np.random.default_rng(number), np.cumsum(share)
        mine = Vectors(vectors.values.copy(), vectors.squares.copy())
        seen = np.zeros(len(share), np.int64)
        for batch in batches:
            for data in batch.column("units"):
                units = np.frombuffer(data.as_buffer(), "<u2")
                around = contexts(units)
                first, end = len(units) * number // ROUNDS, len(units) * (number + 1) // ROUNDS
                seen += np.bincount(units[first:end], minlength=len(share))
                for start in range(first, end, BATCH):
                    now = slice(start, min(end, start + BATCH))
                    noise = np.searchsorted(edges, random.random(NOISE) * edges[-1], "right").astype(np.uint16)
                    mine.learn(units[now], [a[now] for a in around], noise)
        for block in range(0, len(share), UNIT_BLOCK):
            rows = block + np.flatnonzero(seen[block : block + UNIT_BLOCK])
            learned = np.concatenate([mine.values[:, rows], mine.squares[:, rows, None]], axis=2)
            yield _packed(block, rows, seen[rows].astype(np.float64), learned)

    return run


LEARNED = "block long, units binary, n binary, learned binary"


def _packed(block: int, units: np.ndarray, n: np.ndarray, learned: np.ndarray) -> pa.RecordBatch:
    binary = [pa.array([a.tobytes()], pa.binary()) for a in (units.astype(np.int64), n, learned.astype(np.float32))]
    return pa.RecordBatch.from_arrays([pa.array([block]), *binary], names=["block", "units", "n", "learned"])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    units, n = np.frombuffer(row["units"], np.int64), np.frombuffer(row["n"])
    return units, n, np.frombuffer(row["learned"], np.float32).reshape(3, len(units), RANK + 1)


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block, of all that partitions learned about its units. Rows are
    added up as they come, so memory depends on the number of units alone."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            units, n, learned = _unpacked(row)
            count, total = sums.setdefault(row["block"], (np.zeros(UNIT_BLOCK), np.zeros((3, UNIT_BLOCK, RANK + 1))))
            count[units - row["block"]] += n
            total[:, units - row["block"]] += learned * n[:, None]
    for block, (count, total) in sums.items():
        rows = np.flatnonzero(count)
        yield _packed(block, block + rows, count[rows], total[:, rows] / count[rows, None])


def fit_vectors(sequences: DataFrame, share: np.ndarray) -> Vectors:
    """Train on all ``sequences`` (column units), a part of each per round. A round
    ends with an average made in Spark, so the driver gets one set of vectors,
    whatever the number of partitions."""
    vectors = Vectors.start(len(share))
    for number in range(ROUNDS):
        learned = sequences.mapInArrow(_round(number, vectors, share), LEARNED)
        for row in learned.repartition("block").mapInArrow(_average, LEARNED).collect():
            units, _, met = _unpacked(row.asDict())
            vectors.values[:, units], vectors.squares[:, units] = met[:, :, :RANK], met[:, :, RANK]
    return vectors


@dataclass
class LanguageModel:
    """What tasks need to score texts, and the table of word counts.

    ``counts`` has a row (word, ending, n) per distinct training token.
    ``frequent`` holds the hashes of frequent words in order, and ``logs`` the
    log10 of their counts plus one half; ``own`` are the hashes of those with
    vectors of their own. ``share`` is the frequency of each unit, ``norms`` the
    normalisers of its vectors.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    frequent: np.ndarray
    logs: np.ndarray
    own: np.ndarray
    share: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @property
    def total(self) -> float:
        return self.tokens + 0.5 * (self.distinct + 1)

    @property
    def rare_from(self) -> float:
        return self.tokens / FREQUENT_SHARE


def gains(vectors: np.ndarray, norms: np.ndarray, units: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """How many times likelier than by frequency alone the ``units`` are after their contexts."""
    target = vectors[2, units]
    product = lambda role, context: np.exp(np.einsum("ij,ij->i", vectors[role, context], target) - norms[role, context])
    return LAST_WEIGHT * product(0, last) + (1 - LAST_WEIGHT) * product(1, before)


def train(texts: DataFrame) -> LanguageModel:
    """Learn from all rows of ``texts`` (column text; null is an empty text)."""
    texts = texts.select(F.col("text").cast("string").cast("binary").alias("text"))
    counts = tables.stored(texts.mapInArrow(_counts, "word long, ending long, n long").groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    whole = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words")).first()
    tokens, distinct = whole["n"] or 0, whole["words"]
    frequent = counts.where(F.col("n") >= tokens / FREQUENT_SHARE).toPandas().sort_values("word")
    has_own = (F.col("ending") > 0) & (F.col("n") >= tokens / OWN_SHARE)
    own = frequent[(frequent["ending"] > 0) & (frequent["n"] >= tokens / OWN_SHARE)]
    unit = F.when(F.col("ending") == 0, 0).otherwise(1 + F.col("ending") % ENDINGS).alias("unit")
    rest = counts.where(~has_own).groupBy(unit).agg(F.sum(F.col("n") + 0.5).alias("n")).toPandas()
    share = np.zeros(1 + ENDINGS + len(own))
    share[rest["unit"].to_numpy(np.int64)] = rest["n"].to_numpy(np.float64)
    share[1 + ENDINGS :] = own["n"].to_numpy(np.float64) + 0.5
    share /= max(1, share.sum())
    hashes = own["word"].to_numpy(np.int64)
    vectors = Vectors.start(len(share))
    if tokens:
        sequences = tables.stored(texts.mapInArrow(_sequences(hashes), "units binary"), "word-sequences")
        vectors = fit_vectors(sequences.coalesce(1 + tokens // TASK_TOKENS), share)
    return LanguageModel(
        counts=counts,
        tokens=tokens,
        distinct=distinct,
        frequent=frequent["word"].to_numpy(np.int64),
        logs=np.log10(frequent["n"].to_numpy(np.float64) + 0.5),
        own=hashes,
        share=share,
        vectors=vectors.values,
        norms=vectors.normalisers(share) if tokens else np.zeros((2, len(share))),
    )


def slices(size: int, step: int = 65_536) -> list[tuple[int, int]]:
    return [(i, min(size, i + step)) for i in range(0, size, step)]


def _scores(model: dict):
    """Per text one row with the sums over its frequent words, and one row for
    each other distinct word, with the sum of its context scores."""
    names = ["row", "doc_id", "word", "n", "tokens", "known", "base", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = Words(model["own"]), np.zeros(0)
        for texts in tables.text_parts(batches, PART_BYTES):
            if len(known) > CACHED_WORDS:
                known.clear()
                logs = np.zeros(0)
            tokens, sizes = places(texts.column("text").to_pylist(), known)
            hashes = np.array(known.hashes)
            at = find(model["frequent"], hashes[len(logs) :])
            logs = np.concatenate([logs, np.where(at >= 0, np.append(model["logs"], np.nan)[at], np.nan)])
            units, log = known.units()[tokens], logs[tokens]
            around = contexts(units)
            context = np.concatenate(
                [np.log10(gains(model["vectors"], model["norms"], units[i:j], around[0][i:j], around[1][i:j])) for i, j in slices(len(units))]
            )
            context += model["known_log"]
            text = np.repeat(np.arange(len(sizes)), sizes)
            sure = ~np.isnan(log)
            add = lambda values: np.bincount(text[sure], values, len(sizes))
            row = texts.column("row").to_numpy()
            zero = np.zeros(len(sizes))
            whole = [row, None, mixed(row.view(np.uint64)).view(np.int64), zero, sizes, add(None), add(log[sure]), add((log + context)[sure])]
            pairs, back, n = np.unique(text[~sure] * len(known) + tokens[~sure], return_inverse=True, return_counts=True)
            zero = np.zeros(len(pairs))
            rest = [row[pairs // len(known)], None, hashes[pairs % len(known)], n, zero, zero, zero, np.bincount(back, context[~sure], len(pairs))]
            for part, ids in ((whole, texts.column("doc_id")), (rest, pa.nulls(len(pairs), pa.int64()))):
                arrays = [ids if i == 1 else pa.array(x, pa.float64() if i > 5 else pa.int64(), safe=False) for i, x in enumerate(part)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_tokens, n_known (tokens
    that occur in training), base_score and score.

    ``score`` is the model's log10 probability of the whole text.
    ``base_score`` is that of single smoothed word frequencies. Both give a
    word that training lacks the same probability, so their difference is what
    context adds. Null and empty texts consist of their end only. Ids may be
    null or repeat; each row is scored by itself. A model trained on no text gives
    every token a probability of 1, so both scores are 0.
    """
    if not model.tokens:
        words = F.array_remove(F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "[ \\t-\\r]+"), "")
        tokens = (F.size(words) + 1).cast("long").alias("n_tokens")
        zero = F.lit(0.0)
        return docs.select(F.col("doc_id").cast("long"), tokens, F.lit(0).cast("long").alias("n_known"), zero.alias("base_score"), zero.alias("score"))
    unknown = 0.5 / model.total
    shipped = {
        "frequent": model.frequent,
        "logs": model.logs,
        "own": model.own,
        "vectors": model.vectors,
        "norms": model.norms,
        # The counts of all known words, with one half each, sum to this.
        "known_log": math.log10(1 - unknown) - math.log10(model.tokens + 0.5 * model.distinct),
    }
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    schema = "row long, doc_id long, word long, n long, tokens long, known long, base double, score double"
    parts = texts.mapInArrow(_scores(shipped), schema)
    rare = model.counts.where(F.col("n") < model.rare_from).select("word", F.col("n").alias("count"))
    # Rows with the sums of a text have n = 0, so a chance match of their key adds nothing.
    log = F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    seen = F.col("count").isNotNull() | (F.col("n") == 0)
    met = parts.join(rare, "word", "left").select(
        "row",
        "doc_id",
        "tokens",
        (F.col("known") + F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
        (F.col("base") + F.col("n") * log).alias("base"),
        F.when(seen, F.col("score") + F.col("n") * log).otherwise(F.col("n") * math.log10(unknown)).alias("score"),
    )
    summed = met.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("tokens", "known", "base", "score")])
    return summed.select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        F.col("known").alias("n_known"),
        (F.col("base") - F.col("tokens") * math.log10(model.total)).alias("base_score"),
        "score",
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a fifth, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 1, F.lit(False))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model that never saw the held-out fifth."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out()))
    return score_texts(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
