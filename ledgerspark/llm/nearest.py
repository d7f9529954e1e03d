"""Approximate nearest neighbours by randomly rotated one-bit codes.

Every vector is turned by one random rotation and kept as the signs of its
components, one bit each, with two correction scalars. From the bits alone the
inner product with a query can be estimated without bias, and the scalars bound
the error. A candidate is looked at in full only if its highest possible
product reaches the k-th best lowest possible one; those few are ranked by
exact products of the original vectors.

Vectors are packed into blocks, and every block of queries meets every block of
vectors once. A block's answer is the k best of each query, so what is shuffled
depends on the number of queries and blocks, not on the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm import tables

BLOCK = 16_384
QUERY_BLOCK = 512
# Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 3.0


def rotation(dimensions: int) -> np.ndarray:
    """The random rotation for vectors of a length; the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(dimensions).normal(size=(dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(packed bits, scale, error) of non-zero vectors. The product of a vector
    with a query q is about scale * (signs . rotated q), and is off by at most
    error * |q| but for rare cases."""
    dimensions = vectors.shape[1]
    length = np.linalg.norm(vectors.astype(np.float64), axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(dimensions)
    # Product of the unit vector with the unit vector of its signs.
    match = np.maximum(np.abs(turned).sum(axis=1) / np.sqrt(dimensions), 1e-6)
    scale = length / match / np.sqrt(dimensions)
    error = DEVIATIONS * length * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(max(1, dimensions - 1))
    return np.packbits(turned > 0, axis=1), scale.astype(np.float32), error.astype(np.float32)


def search(queries: np.ndarray, query_ids: np.ndarray, block: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, ids, exact products) of each query's k best in one block."""
    ids, vectors, bits, scale, error = block
    dimensions = vectors.shape[1]
    signs = np.unpackbits(bits, axis=1, count=dimensions).astype(np.float32) * 2 - 1
    guess = (queries.astype(np.float32) @ rotation(dimensions)) @ signs.T * scale
    lengths = np.linalg.norm(queries, axis=1)
    for query, query_id, row, length in zip(queries, query_ids, guess, lengths):
        other = ids != query_id
        least = np.where(other, row - error * length, -np.inf)
        bar = np.partition(least, -k)[-k] if len(least) > k else -np.inf
        chosen = np.flatnonzero(other & (row + error * length >= bar))
        exact = (vectors[chosen].astype(np.float64) * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -exact))[:k]
        yield int(query_id), ids[chosen][best], exact[best]


def _pack(size: int, coded: bool):
    """Rows of a partition as blocks of at most ``size`` vectors."""

    def block(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        v = np.concatenate(vectors)
        parts = {"ids": np.concatenate(ids), "vectors": v}
        if coded:
            parts |= dict(zip(("bits", "scale", "error"), encode(v)))
        return pa.RecordBatch.from_arrays([pa.array([p.tobytes()], pa.binary()) for p in parts.values()], names=list(parts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors, held = [], [], 0
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy().astype(np.float64)
            rows = flat.reshape(batch.num_rows, -1)
            all_ids = batch.column("vec_id").to_numpy()
            at = 0
            while at < batch.num_rows:
                take = min(size - held, batch.num_rows - at)
                ids.append(all_ids[at : at + take])
                vectors.append(rows[at : at + take])
                at, held = at + take, held + take
                if held == size:
                    yield block(ids, vectors)
                    ids, vectors, held = [], [], 0
        if held:
            yield block(ids, vectors)

    return run


def _meet(dimensions: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = lambda row, name, kind: np.frombuffer(row[name], kind)
        for batch in batches:
            for row in batch.to_pylist():
                block = (
                    read(row, "ids", np.int64),
                    read(row, "vectors", np.float64).reshape(-1, dimensions),
                    read(row, "bits", np.uint8).reshape(-1, (dimensions + 7) // 8),
                    read(row, "scale", np.float32),
                    read(row, "error", np.float32),
                )
                queries = read(row, "query_vectors", np.float64).reshape(-1, dimensions)
                found = [*search(queries, read(row, "query_ids", np.int64), block, k)]
                if found:
                    arrays = [np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), np.concatenate([i for _, i, _ in found]), np.concatenate([s for _, _, s in found])]
                    yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every row for which ``is_query`` holds:
    query_id, rank (from 1), vec_id, score.

    Nearest means the largest inner product, in double precision; ties go to
    the smaller vec_id. Rows with a null id, and vectors that are null, zero,
    hold null or non-finite components or have another length than most, take
    no part. Rows that repeat an id count once, with their best score.
    """
    usable = f"vec_id is not null and exists({vector}, x -> x <> 0) and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = rows.where(usable)
    common = rows.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    dimensions = common["n"] if common else 1
    rows = rows.where(F.size(vector) == dimensions)
    picked = lambda df: df.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    coded = picked(rows).mapInArrow(_pack(BLOCK, True), "ids binary, vectors binary, bits binary, scale binary, error binary")
    blocks = tables.stored(coded.withColumn("block", F.monotonically_increasing_id()), "coded-vectors")
    numbers = [r["block"] for r in blocks.select("block").collect()]
    queries = picked(rows.where(is_query)).mapInArrow(_pack(QUERY_BLOCK, False), "ids binary, vectors binary")
    queries = queries.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"), F.explode(F.lit(numbers).cast("array<long>")).alias("block"))
    found = queries.join(blocks, "block").mapInArrow(_meet(dimensions, k), "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    return nearest_neighbours(tables.read(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
