"""Quality classifier: a factorisation machine over hashed words, structure
statistics and metadata.

Every distinct word of a text, every statistic and every metadata column is a
feature with a weight and a short vector. The score adds the weights and, for
every pair of features, the product of their vectors. The pair sum equals half
of (square of the sum minus sum of the squares), so scoring takes time linear
in the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables
from ledgerspark.llm.shingles import words

BUCKETS = 1 << 16
RANK = 8
TRAINING_ROWS = 8000
CACHED_WORDS = 150_000
PART_BYTES = 3_000_000

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
MARKS = b"!\"#$%&*+/<=>@[\\]^_`{|}~"
STOPS = b".,;:?'()-"
STATISTICS = 11


class Buckets(dict):
    """Buckets of the words seen so far. Words count without the ASCII
    punctuation around them."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.strip(MARKS + STOPS)) % BUCKETS
        return value


def statistics(text: bytes, split: list[bytes], distinct: int) -> list[float]:
    """Structure of a text: shares of character kinds, repetition, word, line
    and text length, each scaled to about 0 to 1."""
    size, n = len(text) or 1, len(split) or 1
    share = lambda kind: (len(text) - len(text.translate(None, kind))) / size
    lines = text.split(b"\n")
    return [
        share(UPPER), share(LOWER), share(DIGITS), 4 * share(MARKS), 4 * share(STOPS),
        1 - distinct / n, min(len(text) / n / 20, 2.0), np.log1p(n) / 10, np.log1p(len(lines)) / 5,
        1 - len(set(lines)) / len(lines), float(not split),
    ]


def features(batch: pa.RecordBatch, metadata: list[str], buckets: Buckets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word buckets of all texts, words per text, dense features per text)."""
    ids, sizes, dense = [], [], []
    for text in batch.column("text").cast(pa.binary()).to_pylist():
        split = words(text)
        distinct = set(split)
        ids.append(np.fromiter(map(buckets.__getitem__, distinct), np.int32, len(distinct)))
        sizes.append(len(distinct))
        dense.append(statistics(text or b"", split, len(distinct)))
    known = np.array(dense, np.float32).reshape(len(sizes), STATISTICS)
    extra = [np.nan_to_num(np.array(batch.column(c).to_pylist(), np.float64), nan=0, posinf=0, neginf=0) for c in metadata]
    extra = [np.sign(x) * np.log1p(np.abs(x)) / 10 for x in extra]
    return np.concatenate([*ids, np.zeros(0, np.int32)]), np.array(sizes, np.int64), np.column_stack([known, *extra]).astype(np.float32)


@dataclass
class FactorisationMachine:
    """bias, weights and vectors; dense features take the places after the buckets."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, ids: np.ndarray, sizes: np.ndarray, dense: np.ndarray):
        """Per text: scale of a word, sum of the vectors and the score."""
        scale = (1 / np.sqrt(np.maximum(sizes, 1))).astype(np.float32)
        ends = np.cumsum(sizes)
        total = lambda rows: np.array([rows[e - s : e].sum(axis=0) for s, e in zip(sizes, ends)], np.float32).reshape(len(sizes), *rows.shape[1:])
        v = self.vectors[ids]
        dv = self.vectors[BUCKETS:]
        summed = total(v) * scale[:, None] + dense @ dv
        squares = total((v * v).sum(axis=1)) * scale**2 + (dense**2) @ (dv * dv).sum(axis=1)
        linear = total(self.weights[ids]) * scale + dense @ self.weights[BUCKETS:]
        return scale, summed, self.bias + linear + 0.5 * ((summed**2).sum(axis=1) - squares)

    def score(self, ids: np.ndarray, sizes: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Probability of good quality per text."""
        return 1 / (1 + np.exp(-np.clip(self.sums(ids, sizes, dense)[2].astype(np.float64), -30, 30)))


def fit(ids: list[np.ndarray], dense: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.05, penalty: float = 1e-4) -> FactorisationMachine:
    """Fit by stochastic gradients with a step size per feature (AdaGrad).
    Without both kinds of label the score is the share of good texts, or 0.5."""
    places = BUCKETS + dense.shape[1]
    random = np.random.default_rng(7)
    model = FactorisationMachine(0.0, np.zeros(places, np.float32), random.normal(0, 0.05, (places, RANK)).astype(np.float32))
    good = float((labels.sum() + 0.5) / (len(labels) + 1))
    model.bias = float(np.log(good / (1 - good)))
    if len(set(labels.tolist())) < 2:
        model.vectors[:] = 0
        return model
    seen_w, seen_v = np.full(places, 1e-2, np.float32), np.full((places, RANK), 1e-2, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            flat = np.concatenate([ids[i] for i in rows])
            sizes = np.array([len(ids[i]) for i in rows])
            x = dense[rows]
            scale, summed, score = model.sums(flat, sizes, x)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[rows]).astype(np.float32) / len(rows) * 8
            model.bias -= rate * float(error.sum()) / 8
            owner = np.repeat(np.arange(len(rows)), sizes)
            step = (error * scale)[owner]
            used, back = np.unique(flat, return_inverse=True)
            grad_w = np.bincount(back, step, len(used))
            per_word = step[:, None] * (summed[owner] - model.vectors[flat] * scale[owner, None])
            grad_v = np.stack([np.bincount(back, per_word[:, f], len(used)) for f in range(RANK)], axis=1)
            tail = np.arange(BUCKETS, places)
            used = np.concatenate([used, tail])
            grad_w = np.concatenate([grad_w, error @ x]) + penalty * model.weights[used]
            dense_v = (error[:, None] * x).T @ summed - ((error[:, None] * x * x).sum(axis=0))[:, None] * model.vectors[tail]
            grad_v = np.concatenate([grad_v, dense_v]) + penalty * model.vectors[used]
            seen_w[used] += grad_w**2
            seen_v[used] += grad_v**2
            model.weights[used] -= rate * grad_w / np.sqrt(seen_w[used])
            model.vectors[used] -= rate * grad_v / np.sqrt(seen_v[used])
    return model


def _inputs(docs: DataFrame, metadata: list[str], *more: Column) -> DataFrame:
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), *[F.col(c).cast("double").alias(c) for c in metadata], *more)


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents (columns doc_id, quality),
    taken in the order of a hash of their id, so the choice is random but
    repeatable. Null ids and labels are ignored. Only features travel to the
    driver, and their number is bounded by ``rows``."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buckets = Buckets()
        for batch in tables.text_parts(batches, PART_BYTES):
            ids, sizes, dense = features(batch, metadata, buckets)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([ids[e - s : e].tobytes() for s, e in zip(sizes, ends)], pa.binary()),
                    pa.array([d.tobytes() for d in dense], pa.binary()),
                    batch.column("quality").cast(pa.int32()),
                ],
                names=["doc_id", "ids", "dense", "quality"],
            )

    # The chosen labels are at most ``rows`` small rows.
    sample = _inputs(docs.join(F.broadcast(chosen.withColumnRenamed("quality", "_quality")), "doc_id"), metadata, F.col("_quality").cast("int").alias("quality"))
    found = sample.mapInArrow(run, "doc_id long, ids binary, dense binary, quality int").toPandas().sort_values(["doc_id", "ids"])
    ids = [np.frombuffer(b, np.int32) for b in found["ids"]]
    dense = np.array([np.frombuffer(b, np.float32) for b in found["dense"]], np.float32).reshape(len(found), STATISTICS + len(metadata))
    return fit(ids, dense, found["quality"].to_numpy().clip(0, 1))


def with_quality(docs: DataFrame, model: FactorisationMachine, metadata: list[str], into: str = "quality_score") -> DataFrame:
    """``docs`` with each whole text's probability of good quality. Null and
    empty texts get the score of a text without words."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    columns = [F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), *[F.col(c).cast("double").alias(c) for c in metadata]]

    @F.pandas_udf("double")
    def scored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        buckets = Buckets()
        for frame in frames:
            parts = tables.text_parts([pa.RecordBatch.from_pandas(frame, preserve_index=False)], PART_BYTES)
            yield pd.Series(np.concatenate([shipped.value.score(*features(part, metadata, buckets)) for part in parts] or [np.zeros(0)]))

    return docs.withColumn(into, scored(F.struct(*columns)))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept away from training: a third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out third."""
    docs = tables.read(spark, root, "documents")
    model = train(docs, tables.read(spark, root, "labels").where(~held_out()), ["n_chars"])
    scored = with_quality(docs.select("doc_id", "text", "n_chars"), model, ["n_chars"], "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
