"""Group spelling variants: words of the corpus that differ by one letter, and the
much more frequent word that each rare one is probably a misspelling of.

The vocabulary is searched through a bit-sliced position index. For each position
and letter a bitset says which words have that letter there. A query word goes
through its letters once and keeps three bitsets over all words of the index:
those without an error so far, those with one letter replaced, and those with one
letter inserted, whose later letters are compared one position on. Each step is a
few AND and OR operations on machine words, for many query words at once.

An index needn't hold the whole vocabulary. One error leaves the first or the
second half of a word as it is, so words are dealt out by either half, and words
one error apart meet in some index. Where too many words share a half, the other
half is split again, and so on down to the one letter that holds the error. Few
words are equal but for one letter, so no group is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm import tables

# Latin letters with and without accents, in lower case but for accented capitals.
LETTERS = "a-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 7
LEAST_COUNT = 2
RATIO = 10
GROUP_WORDS = 4096
INDEX_WORDS = 2048
PAIRS = "word string, near string, near_n long"


def count_words(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): words of at least ``letters`` letters that occur at least
    ``count`` times in the texts of ``docs``. A-Z count as a-z."""
    text = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{letters},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= count)


def search_groups(words: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """(length, part, word, n): the words of ``words`` (word, n) in groups in which
    words of ``length`` letters meet those that are one error apart.

    A group's words have ``head`` letters at the start and ``tail`` letters at the
    end in common; the error is in between."""
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("length")).where("length > 0")
    half = F.floor(F.col("length") / 2).cast("int")
    first, last = F.struct(half.alias("head"), F.lit(0).alias("tail")), F.struct(F.lit(0).alias("head"), (F.col("length") - half).alias("tail"))
    rows = rows.select("*", F.inline(F.array(first, last)))
    ready = []
    while True:
        kept = F.concat(F.substr("word", F.lit(1), F.col("head")), F.lit(" "), F.substr("word", F.length("word") - F.col("tail") + 1))
        rows = rows.withColumn("part", F.xxhash64("length", "head", "tail", kept))
        between = F.col("length") - F.col("head") - F.col("tail")
        large = tables.stored(rows.where(between > 1).groupBy("part").count().where(F.col("count") > most).select("part"), "large-groups")
        if large.isEmpty():
            ready.append(rows)
            break
        large = tables.small(large, 500_000)
        ready.append(rows.join(large, "part", "left_anti"))
        half = F.floor(between / 2).cast("int")
        first = F.struct((F.col("head") + half).alias("head"), F.col("tail"))
        last = F.struct(F.col("head"), (F.col("tail") + between - half).alias("tail"))
        split = rows.join(large, "part", "left_semi").select("word", "n", "length", F.array(first, last).alias("halves"))
        rows = tables.stored(split.select("word", "n", "length", F.inline("halves")), "split-groups")
    columns = ["length", "part", "word", "n"]
    found = ready[0].select(columns)
    for rows in ready[1:]:
        found = found.unionByName(rows.select(columns))
    return found


def near_words(words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (a, b) of ``words``, all of ``length`` letters or one more: b is
    a with one letter replaced, or with one letter inserted."""
    codes = np.array([*words, "\0" * length + "x"], f"U{length + 1}").view(np.uint32).reshape(len(words) + 1, -1)[:-1]
    letters, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(len(words), -1)
    short = codes[:, length] == np.searchsorted(letters, 0) if letters[0] == 0 else np.zeros(len(words), bool)
    queries = np.flatnonzero(short)
    if not len(queries):
        return queries, queries
    width = -(-len(words) // 64)

    def bits(flags: np.ndarray) -> np.ndarray:
        packed = np.zeros((len(flags), width * 8), np.uint8)
        filled = np.packbits(flags, axis=1, bitorder="little")
        packed[:, : filled.shape[1]] = filled
        return packed.view(np.uint64)

    position = lambda i: bits(codes[:, i] == np.arange(len(letters))[:, None])
    here = position(0)
    exact = np.broadcast_to(bits(np.ones((1, len(words)), bool)), (len(queries), width))
    replaced = np.zeros_like(exact)
    inserted = np.zeros_like(exact)
    for i in range(length):
        letter = codes[queries, i]
        next_ = position(i + 1)
        same = here[letter]
        inserted = (inserted | exact) & next_[letter]
        replaced = (replaced & same) | (exact & ~same)
        exact = exact & same
        here = next_
    ends = bits(short[None, :])
    found = (replaced & ends) | ((inserted | exact) & ~ends)
    row, column = np.nonzero(found)
    flags = np.unpackbits(found[row, column].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(flags)
    return queries[row[word]], column[word] * 64 + bit


def _search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within every part. Rows come sorted by length and part; short
    parts share an index."""

    def search(rows: pd.DataFrame) -> pa.RecordBatch:
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        length = int(rows["length"].iloc[0])
        a, b = near_words(word.tolist(), length)
        longer = np.fromiter((len(w) > length for w in word[b]), bool, len(b))
        # Replacements are found from both sides, insertions from the shorter word.
        a, b = np.concatenate([a, b[longer]]), np.concatenate([b, a[longer]])
        columns = [pa.array(word[a], pa.string()), pa.array(word[b], pa.string()), pa.array(n[b], pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["word", "near", "near_n"])

    held = pd.DataFrame()
    for batch in batches:
        rows = pd.concat([held, batch.to_pandas()], ignore_index=True)
        if rows.empty:
            continue
        part, length = rows["part"].to_numpy(), rows["length"].to_numpy()
        borders = np.flatnonzero((part[1:] != part[:-1]) | (length[1:] != length[:-1])) + 1
        start = 0
        while len(later := borders[np.searchsorted(borders, start, "right") :]):
            # Whole parts with words of one length, as many as fit.
            most = min(start + INDEX_WORDS, np.searchsorted(length, length[start], "right"))
            end = int(later[max(np.searchsorted(later, most, "right") - 1, 0)])
            yield search(rows.iloc[start:end])
            start = end
        held = rows.iloc[start:]
    if len(held):
        yield search(held)


def with_variants(words: DataFrame, ratio: int = RATIO, most: int = GROUP_WORDS) -> DataFrame:
    """``words`` (word, n; each word once) with ``n_near``, the number of words one
    letter apart; ``form``, the most frequent of them (ties: the first by code
    points) if it occurs at least ``ratio`` times as often, and its ``form_n``;
    and ``root``, where the forms of forms end. A word without a form is its own
    root. Without words the result is empty. Groups of more than ``most`` words are
    searched in parts."""
    words = tables.stored(words, "vocabulary")
    groups = search_groups(words, most)
    near = groups.repartition("part").sortWithinPartitions("length", "part").mapInArrow(_search, PAIRS)
    # Two words may meet in several groups.
    pairs = near.groupBy("word", "near").agg(F.max("near_n").alias("near_n"))
    best = pairs.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    often = F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), often["near"].alias("form"), (-often["order"]).alias("form_n")
    )
    found = tables.stored(found, "forms")
    # Every step multiplies the count by ``ratio``, so chains are short.
    step = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    while not roots.join(step, "root", "left_semi").isEmpty():
        roots = tables.stored(roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, letters: int = LEAST_LETTERS, count: int = LEAST_COUNT, ratio: int = RATIO) -> DataFrame:
    """Spelling variants among the words of ``docs`` (text): see
    :func:`count_words` and :func:`with_variants`. Null and empty texts have no
    words, repeated rows count as often as they occur."""
    return with_variants(count_words(docs, letters, count), ratio)
