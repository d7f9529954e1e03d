"""Near-duplicate documents by SuperMinHash signatures, banding, exact
verification and union-find grouping.

1. Every document becomes a set of word shingles. Documents with equal sets
   form a class; only its smallest id goes on, so a huge group of copies is
   one row from here.
2. SuperMinHash signs each set. An element visits the signature's slots in a
   pseudo-random order of its own and offers each slot its visit number plus a
   random fraction. Because one element's ranks are all different, signatures
   vary less than with independent hash functions, and visiting stops once no
   slot can improve. Here the order is an affine permutation drawn per element,
   which needs no memory.
3. Bands of slots put similar sets into shared buckets. Buckets are joined to
   their smallest member only (never in pairs) and give candidate groups.
4. Inside a group the full sets are compared: a search over links visits every
   document once and compares it with those not reached yet. Links need an
   intersection of at least 80 % of the union. Groups too large for one task
   are dealt into chunks by hash; see :func:`_link_chunks`.

With 42 bands of 6 slots, two sets of similarity 0.8 share no band with a
probability of 3 in a million, and linked groups are usually joined by many
links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables
from ledgerspark.llm.components import components
from ledgerspark.llm.shingles import WordHashes, mixed, shingle_sets

SLOTS = 256  # a power of two
ROWS = 6
BANDS = SLOTS // ROWS
PART_BYTES = 3_000_000  # of text signed at once
CHUNK_SHINGLES = 3_000_000
HUBS = 16


def superminhash(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Signatures (documents x SLOTS, unsigned 32-bit: visit number, then 24
    random bits) of non-empty shingle sets given one after the other."""
    n = len(sizes)
    signature = np.full((n, SLOTS), 0xFFFFFFFF, np.uint32)
    flat = signature.reshape(-1)
    base = np.repeat(np.arange(n) * SLOTS, sizes)
    start = (values & np.uint64(SLOTS - 1)).astype(np.int64)
    stride = ((values >> np.uint64(8)) & np.uint64(SLOTS - 1)).astype(np.int64) | 1
    open_docs = np.arange(n)
    for visit in range(SLOTS):
        fraction = (mixed(values + np.uint64(visit * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(40)).astype(np.uint32)
        np.minimum.at(flat, base + ((start + stride * visit) & (SLOTS - 1)), fraction | np.uint32(visit << 24))
        still = signature[open_docs].max(axis=1) >= np.uint64((visit + 1) << 24)
        if not still.all():
            open_docs = open_docs[still]
            if not len(open_docs):
                break
            alive = np.zeros(n, bool)
            alive[open_docs] = True
            keep = alive[base // SLOTS]
            values, base, start, stride = values[keep], base[keep], start[keep], stride[keep]
    return signature


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per document and band."""
    rows = signature[:, : BANDS * ROWS].reshape(len(signature), BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :] + np.zeros((len(signature), 1), np.uint64)
    for i in range(ROWS):
        key = mixed(key * np.uint64(31) + rows[:, :, i])
    return key.view(np.int64)


def _sign(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in tables.text_parts(batches, PART_BYTES):
            values, sizes = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist(), width, hashes)
            ends = np.cumsum(sizes)
            keys = [xxhash.xxh3_128_digest(values[e - s : e].tobytes()) if s else None for s, e in zip(sizes, ends)]
            bands = np.zeros((len(sizes), BANDS), np.int64)
            if len(values):
                bands[sizes > 0] = band_keys(superminhash(values, sizes[sizes > 0]))
            offsets = pa.array(np.arange(len(sizes) + 1) * BANDS, pa.int32())
            arrays = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)))]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    return run


def linked_groups(values: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(group, reached): for every set the number of the first set of its
    group, and how many sets were first reached from it.

    Each set is compared with all sets not reached yet, so every link that
    joins two groups is found, and a group of close copies takes little more
    than one pass over its shingles."""
    n = len(sizes)
    _, codes = np.unique(values, return_inverse=True)
    marked = np.zeros(len(codes) and int(codes.max()) + 1, bool)
    starts = np.cumsum(sizes) - sizes
    group, reached = np.full(n, -1), np.zeros(n, np.int64)
    rest = np.arange(n)
    rest_codes, rest_sizes = codes, sizes
    for first in range(n):
        if group[first] >= 0:
            continue
        group[first] = first
        frontier = [first]
        rest_starts = None
        while frontier:
            x = frontier.pop()
            if rest_starts is None:
                keep = group[rest] < 0
                rest_codes, rest = rest_codes[np.repeat(keep, rest_sizes)], rest[keep]
                rest_sizes = sizes[rest]
                rest_starts = np.cumsum(rest_sizes) - rest_sizes
            if not len(rest):
                break
            own = codes[starts[x] : starts[x] + sizes[x]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_codes], rest_starts, dtype=np.int64)
            marked[own] = False
            hits = rest[100 * common >= percent * (sizes[x] + rest_sizes - common)]
            if len(hits):
                group[hits] = first
                reached[x] = len(hits)
                frontier.extend(hits.tolist())
                rest_starts = None
    return group, reached


def _search(width: int, percent: int):
    """Links inside one chunk of a candidate group."""
    names = ["doc_id", "candidate", "chunk", "root", "visits"]

    def run(batches):
        hashes = WordHashes()
        for rows in tables.runs(batches, ["candidate", "chunk"]):
            ids = rows.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            texts = rows.column("text").cast(pa.binary()).to_pylist()
            values, sizes = shingle_sets([texts[i] for i in order], width, hashes)
            group, reached = linked_groups(values, sizes, percent)
            largest = np.bincount(group).argmax()
            hubs = np.zeros(len(group), bool)
            hubs[np.argsort(-reached, kind="stable")[:HUBS]] = True
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids[order]),
                    rows.column("candidate").combine_chunks(),
                    rows.column("chunk").combine_chunks(),
                    pa.array(ids[order][group]),
                    pa.array((group != largest) | hubs),
                ],
                names=names,
            )

    return run


def _receive(width: int, percent: int):
    """Links between the residents of a chunk and visitors from other chunks."""

    def run(batches):
        resident, hashes = None, WordHashes()
        for rows in tables.runs(batches, ["candidate", "chunk", "part"]):
            texts = rows.column("text").cast(pa.binary()).to_pylist()
            values, sizes = shingle_sets(texts, width, hashes)
            roots = rows.column("root").to_numpy()
            if rows.column("part")[0].as_py() < 0:
                known, codes = np.unique(values, return_inverse=True)
                resident = known, codes, sizes, np.cumsum(sizes) - sizes, roots
                continue
            known, codes, own_sizes, starts, own_roots = resident
            marked, found, stop = np.zeros(len(known), bool), set(), 0
            for size, root in zip(sizes, roots):
                start, stop = stop, stop + size
                places = np.searchsorted(known, values[start:stop])
                places = places[known[np.minimum(places, len(known) - 1)] == values[start:stop]]
                marked[places] = True
                common = np.add.reduceat(marked[codes], starts, dtype=np.int64)
                marked[places] = False
                hits = 100 * common >= percent * (size + own_sizes - common)
                found.update((int(root), int(r)) for r in np.unique(own_roots[hits]))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def _link_chunks(texts: DataFrame, found: DataFrame, width: int, percent: int) -> DataFrame:
    """Join groups across the chunks of large candidate groups.

    Most documents of a chunk belong to its largest group. All others, and the
    best connected few of that group, visit every other chunk. A second visit
    is made by largest groups that stayed apart from their candidate group's
    overall largest. Then each document has met all others, or both belong to
    one group; visitors are streamed, so a task holds one chunk at a time.
    """
    found = found.withColumn("label", F.col("root"))
    edges = None
    for visit in range(2):
        if visit:
            size = found.groupBy("candidate", "label").count()
            top = size.groupBy("candidate").agg(F.max_by("label", F.struct("count", "label")).alias("top"))
            visitors = found.join(top, "candidate").where("label <> top and not visits").drop("top")
            if visitors.isEmpty():
                break
        else:
            visitors = found.where("visits")
        own = found.join(texts.select("doc_id", "text", "chunks"), "doc_id")
        away = visitors.select("doc_id").join(own, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        columns = ["candidate", "chunk", "part", "root", "text"]
        away = away.where("other <> chunk").withColumn("part", F.col("chunk")).withColumn("chunk", F.col("other"))
        rows = own.withColumn("part", F.lit(-1)).select(columns).union(away.select(columns))
        met = rows.repartition("candidate", "chunk").sortWithinPartitions("candidate", "chunk", "part").mapInArrow(_receive(width, percent), "a long, b long")
        edges = met if edges is None else edges.union(met)
        edges = tables.stored(edges, "chunk-links")
        joined = components(edges).select(F.col("node").alias("root"), "component")
        found = found.drop("label").join(joined, "root", "left").withColumn("label", F.coalesce("component", "root")).drop("component")
        found = tables.stored(found, "joined-chunks")
    return found.select("doc_id", F.col("label").alias("root"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    n_shingles, component_id, kept.

    Two documents are linked when their sets of ``width``-word shingles share
    at least ``percent`` % of their union. ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks that document. Null and empty
    texts, and texts of white space, have no shingles and are linked with
    nothing. Rows without an id are linked with nothing and kept, with a null
    component_id. Rows that repeat an id count as one document.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = tables.stored(
        named.mapInArrow(_sign(width), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures"
    )
    linkable = signed.where("doc_id is not null and set_key is not null")
    classes = linkable.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    firsts = linkable.join(classes.select(F.col("first").alias("doc_id"), "set_key"), ["doc_id", "set_key"], "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a <> last").drop("last")
    candidates = components(banded.join(buckets, "band").select("a", F.col("doc_id").alias("b")))
    candidates = tables.stored(candidates.select(F.col("node").alias("doc_id"), F.col("component").alias("candidate")), "candidates")

    sizes = linkable.groupBy("doc_id").agg(F.max("n_shingles").alias("n")).join(candidates, "doc_id").groupBy("candidate").agg(F.sum("n").alias("n"))
    chunks = sizes.select("candidate", F.ceil(F.col("n") / chunk_shingles).cast("int").alias("chunks"))
    dealt = candidates.join(chunks, "candidate").withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int"))
    texts = named.join(dealt, "doc_id").select("doc_id", "text", "candidate", "chunk", "chunks")
    found = tables.stored(
        texts.repartition("candidate", "chunk")
        .sortWithinPartitions("candidate", "chunk")
        .mapInArrow(_search(width, percent), "doc_id long, candidate long, chunk int, root long, visits boolean"),
        "links",
    )
    split = chunks.where("chunks > 1")
    roots = found.select("doc_id", "root")
    if not split.isEmpty():
        large = found.join(split.select("candidate"), "candidate", "left_semi")
        small = found.join(split.select("candidate"), "candidate", "left_anti")
        roots = small.select("doc_id", "root").union(_link_chunks(texts.where("chunks > 1"), large, width, percent))
    roots = roots.groupBy(F.col("doc_id").alias("first")).agg(F.min("root").alias("root"))
    classes = classes.join(roots, "first", "left").select("set_key", F.coalesce("root", "first").alias("component"))
    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes, "set_key", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of neighbouring words."""
    return near_duplicate_groups(tables.read(spark, root, "documents"), width=2)
