"""Removal of lines that recur across documents, by a tree of line templates.

Lines are parsed to a fixed depth: by their number of tokens, then by their
leading tokens. Lines that end in the same leaf are compared place by place.
Those that agree in most places become one template, in which the differing
places are variable fields. Tokens with digits are variable from the start. So
a footer with another date, or a copied passage with a changed name, is
recognised as the same line.

A template found in several documents stays in the first of them, the one with
the smallest doc_id, and is dropped from the others.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables

DEPTH = 3
MIN_TOKENS = 5
MIN_DOCUMENTS = 2
FILTER_BITS = 1 << 26
PART_BYTES = 4_000_000
LEAF_TOKENS = 2_000_000
SMALL_ROWS = 500_000
VARIABLE = 0  # token code that matches everything

DIGIT = re.compile(rb"\d")
# A line of at least MIN_TOKENS tokens, for Spark's regular expressions.
LONG_LINE = rf"(?md)^[ \t\x0B\f\r]*+(?:\S++[ \t\x0B\f\r]++){{{MIN_TOKENS - 1}}}\S[^\n]*+"


def fields_allowed(tokens: int) -> int:
    """Places in which two lines of one template may differ: none in short
    lines, about a quarter in long ones."""
    return max(0, (tokens - 4) // 4)


class Codes(dict):
    """32-bit codes of the tokens seen so far; tokens with digits are variable."""

    def __missing__(self, token: bytes) -> int:
        if len(self) > 150_000:
            self.clear()
        code = self[token] = VARIABLE if DIGIT.search(token) else xxhash.xxh32_intdigest(token) or 1
        return code


def leaf_of(tokens: list[bytes], codes: Codes) -> int:
    """Leaf of the tree: a hash of the token count and the leading tokens."""
    key = np.array([len(tokens), *map(codes.__getitem__, tokens[:DEPTH])], np.uint64)
    return xxhash.xxh3_64_intdigest(key.tobytes())


def split_lines(text: bytes | None) -> list[bytes]:
    return text.split(b"\n") if text else []


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the leaves in each document, each once."""
    known = Codes()
    for batch in tables.text_parts(batches, PART_BYTES):
        found: list[int] = []
        for text in batch.column("text").to_pylist():
            split = (line.split() for line in split_lines(text))
            found.extend({leaf_of(tokens, known) for tokens in split if len(tokens) >= MIN_TOKENS})
        yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], names=["leaf"])


def _candidates(bits: np.ndarray):
    """Lines whose leaf may occur in enough documents, with their token codes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Codes()
        for batch in tables.text_parts(batches, PART_BYTES):
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for number, line in enumerate(split_lines(text)):
                    tokens = line.split()
                    if len(tokens) < MIN_TOKENS:
                        continue
                    leaf = leaf_of(tokens, known)
                    bit = leaf % FILTER_BITS
                    if int(bits[bit >> 6]) >> (bit & 63) & 1:
                        codes = np.fromiter(map(known.__getitem__, tokens), np.uint32, len(tokens)).tobytes()
                        signed = leaf - 2**64 if leaf >= 2**63 else leaf
                        rows.append((doc_id, number, signed, xxhash.xxh3_64_intdigest(codes) - 2**63, codes))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "number", "leaf", "line", "codes"])

    return run


def cluster(lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(template number per line, templates) of token codes (lines x tokens).
    Each line joins the template it agrees with most, if it may, and turns the
    places that differ into variable fields; otherwise it starts a template."""
    allowed = fields_allowed(lines.shape[1])
    templates = np.zeros((0, lines.shape[1]), lines.dtype)
    room = np.zeros((16, lines.shape[1]), lines.dtype)
    used, of = 0, np.zeros(len(lines), np.int64)
    for i, line in enumerate(lines):
        templates = room[:used]
        differs = (templates != line) & (templates != VARIABLE)
        # Fields that are variable already count, so a template cannot grow to match everything.
        fields = (differs | (templates == VARIABLE) & (line != VARIABLE)).sum(axis=1)
        best = int(fields.argmin()) if used else -1
        if best >= 0 and fields[best] <= allowed:
            room[best][differs[best]] = VARIABLE
            of[i] = best
            continue
        if used == len(room):
            room = np.concatenate([room, np.zeros_like(room)])
        room[used] = line
        of[i] = used
        used += 1
    return of, room[:used]


def _cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(line, template, codes of the template) for each part of a leaf."""
    for rows in tables.runs(batches, ["leaf", "part"]):
        names = rows.column("line").to_numpy()
        order = np.argsort(names)
        codes = np.frombuffer(b"".join(rows.column("codes").to_pylist()), np.uint32).reshape(len(names), -1)[order]
        of, templates = cluster(codes)
        first = np.unique(of, return_index=True)[1]
        leaf = rows.column("leaf").combine_chunks()
        packed = [templates[t].tobytes() for t in of]
        yield pa.RecordBatch.from_arrays([leaf, pa.array(names[order]), pa.array(names[order][first][of]), pa.array(packed, pa.binary())], names=["leaf", "line", "template", "codes"])


def _templates(lines: DataFrame) -> DataFrame:
    """(line, template) for distinct lines (leaf, line, codes).

    Leaves are dealt into parts of bounded size by a hash of their lines. The
    templates of the parts, far fewer than the lines, are then clustered again
    per leaf."""
    schema = "leaf long, line long, template long, codes binary"
    size = lines.groupBy("leaf").agg(F.ceil(F.sum(F.octet_length("codes")) / (4 * LEAF_TOKENS)).alias("parts"))
    dealt = lines.join(size, "leaf").withColumn("part", F.pmod(F.col("line"), F.col("parts")))
    grouped = lambda df: df.repartition("leaf", "part").sortWithinPartitions("leaf", "part").select("leaf", "part", "line", "codes").mapInArrow(_cluster, schema)
    first = tables.stored(grouped(dealt), "line-templates")
    several = size.where("parts > 1")
    if several.isEmpty():
        return first.select("line", "template")
    heads = first.where("line = template").join(several.select("leaf"), "leaf", "left_semi").withColumn("part", F.lit(0))
    second = grouped(heads).select(F.col("line").alias("template"), F.col("template").alias("joined"))
    return first.join(second, "template", "left").select("line", F.coalesce("joined", "template").alias("template"))


def recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, lines): numbers, from 0, of the lines of each document that an
    earlier document has too, where at least ``min_documents`` share them.
    Lines of fewer than five tokens never count. Rows without an id are left out."""
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    leaves = texts.mapInArrow(_leaves, "leaf long").groupBy("leaf").count().where(F.col("count") >= min_documents)
    # A filter of fixed size (8 MB) keeps most lines out of the shuffle; a line it lets pass by chance does no harm.
    bit = F.expr(f"leaf & {FILTER_BITS - 1}L")
    words = leaves.select(F.shiftright(bit, 6).alias("at"), F.expr(f"shiftleft(1L, cast((leaf & {FILTER_BITS - 1}L) & 63 as int))").alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    found = words.toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    shipped = docs.sparkSession.sparkContext.broadcast(bits.view(np.uint64))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _candidates(shipped.value)(batches)

    rows = tables.stored(texts.mapInArrow(candidates, "doc_id long, number int, leaf long, line long, codes binary"), "candidate-lines")
    lines = rows.groupBy("leaf", "line").agg(F.max("codes").alias("codes"))
    known = rows.select("doc_id", "number", "line").join(_templates(lines), "line")
    known = tables.stored(known.select("doc_id", "number", "template"), "known-lines")
    shared = known.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    shared = shared.where(F.col("n") >= min_documents).select("template", "first")
    return known.join(shared, "template").where("doc_id > first").groupBy("doc_id").agg(F.collect_set("number").alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, into: str = "dropped_lines") -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without recurring lines;
    ``into`` gets how many were dropped.

    All rows stay, also those that lose every line; their text is then empty.
    Null and empty texts, and rows without an id, stay as they are. Rows that
    repeat an id count as one document.
    """
    found = recurring_lines(docs, min_documents).select(F.col("doc_id").alias("_found_id"), F.col("lines").alias("_found_lines"))
    joined = docs.join(found, docs["doc_id"] == found["_found_id"], "left")
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (line, i) -> not array_contains(_found_lines, i)), '\\n')")
    text = F.when(F.col("_found_lines").isNull(), F.col("text")).otherwise(kept)
    count = F.coalesce(F.size("_found_lines"), F.lit(0))
    return joined.withColumns({"text": text, into: F.when(F.col("_found_lines").isNull(), 0).otherwise(count)}).drop("_found_id", "_found_lines")


def drop_copies(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, into: str = "dropped_lines") -> DataFrame:
    """``docs`` without recurring lines, and without documents that have nothing
    of their own left: no text, or only lines too short to be compared, which an
    earlier document has in the same order. Short lines found nowhere else stay."""
    cleaned = drop_recurring_lines(docs, min_documents, into)
    short = F.trim(F.regexp_replace(F.regexp_replace("text", LONG_LINE, ""), r"\s++", " "))
    rest = F.when(short != "", F.xxhash64(short))
    stub = (F.col(into) > 0) & ~F.col("text").rlike(LONG_LINE)
    cleaned = tables.stored(cleaned.withColumns({"_rest": rest, "_stub": F.coalesce(stub, F.lit(False))}), "cleaned-documents")
    first = cleaned.where("_rest is not null").groupBy("_rest").agg(F.min("doc_id").alias("_first"), F.max("_stub").alias("_any")).where("_any")
    first = tables.small(tables.stored(first.select("_rest", "_first"), "short-lines"), SMALL_ROWS)
    copies = cleaned.where("_stub").select("doc_id", "_rest").join(first, "_rest").where("doc_id > _first")
    copies = tables.stored(copies.select(F.col("doc_id").alias("_copy_id"), F.col("_rest").alias("_copy_rest")), "short-copies")
    same = (F.col("doc_id") == F.col("_copy_id")) & (F.col("_rest") == F.col("_copy_rest")) & F.col("_stub")
    left = cleaned.where("not _stub or _rest is not null")
    return left.join(tables.small(copies, SMALL_ROWS), same, "left_anti").drop("_rest", "_stub")


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines they share with earlier ones."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs).select("doc_id", "dropped_lines", "text")
