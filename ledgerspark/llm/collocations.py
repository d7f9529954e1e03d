"""Phrases whose words occur together more often than their parts suggest.

Texts are cut at punctuation and line ends and kept in chunks of numbered words.
Phrases are found by length. A phrase of k words is a pair: its first k - 1 words
and its last k - 1 words, both frequent phrases themselves. So every round does the
same: count pairs of neighbouring numbers, keep the frequent pairs, number them by
frequency, and write the chunks again with these numbers.

Numbers are roughly by frequency, so frequent pairs lie close together in the square
of all pairs. The square is cut into tiles. In a chunk, tiles with many occurrences
are counted by direct address, with one counter per pair (numpy's bincount); the
occurrences in sparse tiles are sorted as coordinates and counted in runs.

The words or pairs of a language are dealt by hash into parts of bounded size. A chunk
sends each part one packed block with its own ones and their counts. The part adds them
up, numbers the frequent ones and answers every chunk with the numbers it needs, packed
again. So no task holds the vocabulary or all pairs, a pair reaches its part at most once
from each chunk, and what travels is a few bytes for each distinct pair of a chunk.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm import tables

LONGEST = 5  # words
LEAST_COUNT = 100
CONTAINED = 100  # per cent of a phrase's occurrences that lie in a longer one
TOP = 2000
CHUNK_WORDS = 1 << 20
PART_WORDS = 1 << 21  # a language has one part for so many words of text
PART_BYTES = 1 << 20
TILE = 1 << 9  # numbers on a tile's side
DENSE = 8  # a tile with one occurrence for so many pairs is counted by direct address

# A-Z to lower case; punctuation and line ends to full stops.
BREAKS = b".,;:!?\n\x0b\x0c\r"
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ" + BREAKS, b"abcdefghijklmnopqrstuvwxyz" + b"." * len(BREAKS))
CHUNKS = "chunk long, lang string, words array<string>, counts array<long>, ids binary"
NUMBERS = "chunk long, lang string, parts long, ids binary"
BLOCKS = "lang string, part long, parts long, chunk long, pairs binary, words binary"
ANSWERS = "lang string, chunk long, pairs binary, often array<struct<phrase: string, a: long, b: long, id: long, n: long>>"


def packed(*columns: np.ndarray) -> bytes:
    """Columns of numbers from -1, all of one length, in few bytes: most numbers are
    small, so the first bytes of all come first, then the second ones and so on."""
    numbers = (np.stack(columns) + 1).astype("<i4")
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpacked(data: bytes, columns: int = 1) -> np.ndarray:
    """The ``columns`` of ``packed``, one in each row."""
    numbers = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T
    return np.ascontiguousarray(numbers).view("<i4").reshape(columns, -1).astype(np.int64) - 1


def packed_pairs(a: np.ndarray, b: np.ndarray, value: np.ndarray) -> bytes:
    """Pairs in the order of ``a``, each with a value."""
    return packed(np.diff(a, prepend=0), b, value)


def unpacked_pairs(blocks: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, value, sizes): the pairs of all ``blocks``, and how many each has."""
    found = [unpacked(block, 3) for block in blocks.to_pylist()]
    a = np.concatenate([np.cumsum(block[0]) for block in found])
    return a, *np.concatenate([block[1:] for block in found], axis=1), np.array([block.shape[1] for block in found])


def _chunk(partition: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of the texts in a partition, one per language and about CHUNK_WORDS
    words in all languages: the distinct words, their counts, and the text as
    indexes of these words, with -1 where a piece of text ends."""
    vocabularies: dict[str, dict[bytes, int]] = {}
    texts: dict[str, list[np.ndarray]] = {}
    made = held = 0

    def chunks() -> Iterator[pa.RecordBatch]:
        nonlocal made
        for lang, words in vocabularies.items():
            ids = np.concatenate(texts[lang])
            counts = np.bincount(ids[ids > 0], minlength=len(words) + 1)[1:]
            columns = [[(partition << 32) + made], [lang], [[w.decode() for w in words]], [counts.tolist()], [packed(ids - 1)]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, CHUNK_TYPES)], ["chunk", "lang", "words", "counts", "ids"])
            made += 1
        vocabularies.clear()
        texts.clear()

    for batch in tables.text_parts(batches, PART_BYTES):
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            words, parts = vocabularies.setdefault(lang, {}), texts.setdefault(lang, [])
            text = text.translate(NORMAL)
            start = 0
            while start < len(text):
                # Long texts go in parts that end between words.
                space = re.compile(rb"[ \t.]").search(text, start + PART_BYTES) if len(text) - start > PART_BYTES else None
                end = space.start() if space else len(text)
                found = text[start:end].replace(b".", b" . ").split()
                parts.append(np.fromiter((0 if w == b"." else words.setdefault(w, len(words) + 1) for w in found), np.int64, len(found)))
                held += len(found)
                start = end
            parts.append(np.zeros(1, np.int64))
        if held >= CHUNK_WORDS:
            yield from chunks()
            held = 0
    yield from chunks()


CHUNK_TYPES = [pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary()]


def chunked(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, text) as a stored table of chunks."""

    def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        return _chunk(TaskContext.get().partitionId(), batches)

    return tables.stored(docs.mapInArrow(chunks, CHUNKS), "chunks")


def count_pairs(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(a, b, n): how often each pair of neighbouring numbers occurs in ``ids``;
    pairs with a negative number don't count."""
    both = (ids[:-1] >= 0) & (ids[1:] >= 0)
    a, b = ids[:-1][both], ids[1:][both]
    if not len(a):
        return a, b, a
    side = int(max(a.max(), b.max())) // TILE + 1
    tile = a // TILE * side + b // TILE
    order = np.argsort(tile, kind="stable")
    a, b, tile = a[order], b[order], tile[order]
    starts = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1]])
    sizes = np.diff(np.r_[starts, len(a)])
    dense = sizes * DENSE >= TILE * TILE
    found = []
    for start, size in zip(starts[dense], sizes[dense]):
        row, column = a[start] // TILE * TILE, b[start] // TILE * TILE
        inside = slice(start, start + size)
        counts = np.bincount((a[inside] - row) * TILE + b[inside] - column, minlength=TILE * TILE)
        cells = np.flatnonzero(counts)
        found.append((row + cells // TILE, column + cells % TILE, counts[cells]))
    sparse = np.repeat(~dense, sizes)
    a, b = a[sparse], b[sparse]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][: len(a)])
    found.append((a[starts], b[starts], np.diff(np.r_[starts, len(a)])))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _dealt(chunk: dict, part: np.ndarray, a: np.ndarray, b: np.ndarray, n: np.ndarray, words: list[str] | None = None) -> pa.RecordBatch:
    """The pairs of a chunk with their counts, one block for each part."""
    order = np.lexsort((b, a, part))
    a, b, n, part = a[order], b[order], n[order], part[order]
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    blocks = list(zip(starts, [*starts[1:], len(a)]))
    texts = [zstandard.compress(" ".join([words[k] for k in a[i:j]]).encode(), 1) if words else None for i, j in blocks]
    lang, parts, number = (pa.repeat(pa.scalar(chunk[c], t), len(blocks)) for c, t in (("lang", pa.string()), ("parts", pa.int64()), ("chunk", pa.int64())))
    pairs = pa.array([packed_pairs(a[i:j], b[i:j], n[i:j]) for i, j in blocks], pa.binary())
    columns = [lang, pa.array(part[starts], pa.int64()), parts, number, pairs, pa.array(texts, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["lang", "part", "parts", "chunk", "pairs", "words"])


def _word_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every chunk. As pairs, they have a b of -1."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk = batch.slice(i, 1).to_pylist()[0]
            words = chunk["words"]
            part = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words)) % chunk["parts"]
            yield _dealt(chunk, part, np.arange(len(words)), np.full(len(words), -1), np.array(chunk["counts"], np.int64), words)


def _pair_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of neighbouring numbers in every chunk."""
    for batch in batches:
        for i in range(batch.num_rows):
            chunk = batch.slice(i, 1).to_pylist()[0]
            a, b, n = count_pairs(unpacked(chunk["ids"])[0])
            mixed = (a.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + b.astype(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
            yield _dealt(chunk, ((mixed >> np.uint64(33)) % np.uint64(chunk["parts"])).astype(np.int64), a, b, n)


def frequent(blocks: DataFrame, count: int, answer: bool = True) -> DataFrame:
    """What occurs at least ``count`` times in a language, from the ``blocks`` of its chunks.

    A row without ``chunk`` lists frequent words or pairs in ``often``, with their
    number id and their count n. The others, only there with ``answer``, hold those
    of a chunk with their numbers."""

    def add_up(blocks: pa.Table) -> pa.Table:
        lang, part, parts = (blocks.column(c)[0].as_py() for c in ("lang", "part", "parts"))
        a, b, n, sizes = unpacked_pairs(blocks.column("pairs"))
        first, words = a, None
        if not blocks.column("words").null_count:
            # A word has another place in every chunk.
            texts = pa.array([zstandard.decompress(w) for w in blocks.column("words").to_pylist()], pa.large_binary())
            places = pc.split_pattern(texts.cast(pa.large_string()), " ").flatten().dictionary_encode()
            first, words = places.indices.to_numpy().astype(np.int64), places.dictionary
        order = np.lexsort((b, first))
        x, y = first[order], b[order]
        starts = np.flatnonzero(np.r_[True, (x[1:] != x[:-1]) | (y[1:] != y[:-1])])
        totals = np.add.reduceat(n[order], starts)
        often = np.flatnonzero(totals >= count)
        often = often[np.argsort(-totals[often], kind="stable")]
        number = np.full(len(starts), -1)
        number[often] = np.arange(len(often)) * parts + part
        x, y = x[starts[often]], y[starts[often]]
        phrases = pa.nulls(len(x), pa.string())
        if words is not None:
            phrases, x = words.take(pa.array(x)).cast(pa.string()), y
        listed = pa.StructArray.from_arrays([phrases, *map(pa.array, (x, y, number[often], totals[often]))], ["phrase", "a", "b", "id", "n"])
        found = [(None, None)] if len(often) else []
        if answer and found:
            ids = np.empty(len(a), np.int64)
            ids[order] = np.repeat(number, np.diff(np.r_[starts, len(a)]))
            ends = np.cumsum(sizes)
            for chunk, i, j in zip(blocks.column("chunk").to_pylist(), ends - sizes, ends):
                known = i + np.flatnonzero(ids[i:j] >= 0)
                if len(known):
                    found.append((chunk, packed_pairs(a[known], b[known], ids[known])))
        lists = pa.ListArray.from_arrays(pa.array([0] + [len(often)] * len(found), pa.int32()), listed)
        columns = [pa.array([lang] * len(found), pa.string()), pa.array([c for c, _ in found], pa.int64()), pa.array([p for _, p in found], pa.binary()), lists]
        return pa.Table.from_arrays(columns, ["lang", "chunk", "pairs", "often"])

    return tables.stored(blocks.groupBy("lang", "part").applyInArrow(add_up, ANSWERS), "frequent")


def _renumber(chunks: pa.Table, known: pa.Table) -> pa.Table:
    """A chunk with each pair of neighbours replaced by its number, -1 if it has
    none. ``known`` has blocks with the pairs of the chunk that have one, or with the
    single words: these have a b of -1."""
    if not chunks.num_rows or not known.num_rows:
        return chunks.slice(0, 0)
    ids = unpacked(chunks.column("ids")[0].as_py())[0]
    a, b, number, _ = unpacked_pairs(known.column("pairs"))
    if b[0] < 0:
        lookup = np.full(max(int(ids.max()), int(a.max())) + 2, -1, np.int64)
        lookup[a] = number
        ids = lookup[ids]  # -1 reads the last element
    else:
        width = int(max(ids.max(), b.max())) + 1
        pairs = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * width + ids[1:], -1)
        keys = a * width + b
        order = np.argsort(keys)
        keys, number = keys[order], number[order]
        at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
        ids = np.where(keys[at] == pairs, number[at], -1)
    return chunks.set_column(3, "ids", pa.array([packed(ids)], pa.binary()))


def renumbered(chunks: DataFrame, found: DataFrame) -> DataFrame:
    """``chunks`` written anew with the numbers that ``frequent`` answered. Chunks in
    which nothing is numbered go."""
    known = found.where(F.col("chunk").isNotNull()).select(F.col("chunk").alias("chunk_known"), "pairs")
    rows = chunks.select("chunk", "lang", "parts", "ids").groupBy("chunk").cogroup(known.groupBy("chunk_known"))
    return tables.stored(rows.applyInArrow(_renumber, NUMBERS), "numbered-chunks")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, count: int = LEAST_COUNT) -> tuple[list[DataFrame], DataFrame]:
    """(phrases, totals) of ``docs`` (lang, text).

    ``phrases`` has one table for each number of words from 1 to ``longest``, with
    the phrases that occur at least ``count`` times in a language: lang, id, phrase,
    n, the ids ``a`` and ``b`` of its first and last words but one, and in ``firsts``
    and ``lasts`` how often its first and last 1, 2, ... words occur. ``totals``
    counts all words of each language."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chunks = chunked(texts)
    size = F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)
    totals = tables.stored(chunks.groupBy("lang").agg(F.sum(size).alias("total")), "totals")
    chunks = chunks.join(totals.select("lang", (F.floor(F.col("total") / PART_WORDS) + 1).alias("parts")), "lang")
    found = frequent(chunks.select("chunk", "lang", "parts", "words", "counts").mapInArrow(_word_blocks, BLOCKS), count)
    listed = found.where(F.col("chunk").isNull()).select("lang", F.inline("often"))
    levels = [tables.stored(listed.withColumns({"firsts": F.array("n"), "lasts": F.array("n")}), "phrases")]
    for words in range(2, longest + 1):
        chunks = renumbered(chunks, found)
        found = frequent(chunks.mapInArrow(_pair_blocks, BLOCKS), count, answer=words < longest)
        often = found.where(F.col("chunk").isNull()).select("lang", F.inline("often")).drop("phrase")
        first = levels[-1].select("lang", F.col("id").alias("a"), F.col("phrase").alias("first"), "firsts")
        last = levels[-1].select("lang", F.col("id").alias("b"), F.col("phrase").alias("last"), "lasts")
        phrase = F.concat_ws(" ", "first", F.substring_index("last", " ", -1))
        named = often.join(first, ["lang", "a"]).join(last, ["lang", "b"]).withColumn("phrase", phrase)
        own = F.array("n")
        level = named.select("lang", "id", "phrase", "n", "a", "b", F.concat("firsts", own).alias("firsts"), F.concat("lasts", own).alias("lasts"))
        levels.append(tables.stored(level, "phrases"))
    return levels, totals


def collocations(docs: DataFrame, longest: int = LONGEST, count: int = LEAST_COUNT, contained: int = CONTAINED, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of 2 to
    ``longest`` words in each language of ``docs`` (lang, text).

    A phrase that occurs a times among n words scores 1000 * a * n / (l * r), rounded
    down, where l and r count the two parts of its weakest cut. Phrases with at least
    ``contained`` per cent of their occurrences inside one longer phrase are left out.
    Ties go by occurrences, then by the phrase in byte order. A null language is
    ``und``; null and empty texts have no words; repeated rows count as often as they
    occur; without frequent phrases the result is empty."""
    levels, totals = frequent_phrases(docs, longest, count)
    found = None
    for words, phrases in enumerate(levels[1:], 2):
        if words <= longest - 1:
            # What lies in a longer phrase also lies in one that is a word longer.
            longer = levels[words].select("lang", F.explode(F.array("a", "b")).alias("id"), F.col("n").alias("_n"))
            longer = longer.groupBy("lang", "id").agg(F.max("_n").alias("_n"))
            phrases = phrases.join(longer, ["lang", "id"], "left").where(F.coalesce(100 * F.col("_n") < contained * F.col("n"), F.lit(True)))
        cuts = F.array(*[F.struct(F.lit(k).alias("k"), F.col("firsts")[k - 1].alias("l"), F.col("lasts")[words - k - 1].alias("r")) for k in range(1, words)])
        rows = phrases.select("lang", "phrase", "n", cuts.alias("cuts"))
        found = rows if found is None else found.unionByName(rows)
    # Products may pass 64 bits, so they are decimals. A language holds up to 10^15 words.
    scored = found.join(totals, "lang").select("lang", "phrase", "total", F.col("n").alias("a"), F.inline("cuts"))
    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(total as decimal(16,0))) div (cast(l as decimal(16,0)) * cast(r as decimal(16,0)))")
    weakest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(tables.read(spark, root, "documents"))
