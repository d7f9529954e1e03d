"""Benchmark decontamination: find benchmark items in documents, also when they
were given new numbers, names or units.

Texts are brought into a template form: numbers, names inside sentences and
units after numbers become typed placeholders, all else is lower-case words.
Windows of five template words are hashed and joined with those of the
benchmark. A capitalised word that starts a sentence may be a name or not, so
windows with one are hashed in both forms. Where enough of an item's windows are found, the words behind the
placeholders are compared: a re-parameterised question replaces equal values by
equal values ("Ann ... Ann" by "Tom ... Tom"). A text that only happens to have
the same template doesn't, and is left alone.

Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import tables

WINDOW = 5
LITERAL_WORDS = 3  # a window needs so many words that are no placeholder
BROADCAST_ROWS = 500_000

UNITS = (
    "km m cm mm mi ft in yd kg g mg lb lbs oz l ml s ms min h hr hrs kwh kw w v mph kph "
    "meters metres kilometers kilometres miles feet inches yards grams kilograms pounds ounces liters litres gallons "
    "seconds minutes hours days weeks months years percent dollars cents euros"
)
# Placeholders stand before the word they replace, so that its value stays at hand.
NUMBER, UNIT, NAME, START = "\u0001", "\u0002", "\u0003", "\u0004"


def marked_words(text: Column) -> Column:
    """Words of a text in lower case; numbers, units, names and capitalised
    words that start a sentence carry their placeholder in front. Punctuation is
    dropped."""
    units = "|".join(UNITS.split())
    # What stands before a capital is looked at only where there is one.
    marked = F.regexp_replace(text, r"\p{Lu}(?<=[^\s.!?:;|]\s.)\p{Ll}+", NAME + "$0")
    marked = F.regexp_replace(marked, rf"\p{{Lu}}(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}].)\p{{Ll}}+", START + "$0")
    marked = F.regexp_replace(marked, rf"(\d)\s?((?i:{units}))\b", f"$1 {UNIT}$2")
    marked = F.regexp_replace(marked, r"\d++(?:[.,:/]\d++)*+", NUMBER + "$0")
    found = F.split(F.lower(marked), rf"(?:[.,:/](?!\d)|[^\p{{L}}\p{{M}}\p{{N}}.,:/{NUMBER}{UNIT}{NAME}{START}])++")
    return F.filter(found, lambda w: w != "")


def template(marked: Column, starts: bool = False) -> Column:
    """Marked words with only the placeholder left of values. Words that start
    a sentence are names if ``starts`` is set, else plain words."""
    start = F.lit(NAME) if starts else None
    return F.transform(marked, lambda w: F.when(w >= " ", w).when(w < START, F.substring(w, 1, 1)).otherwise(start if starts else F.substr(w, F.lit(2))))


def windows(texts: DataFrame, keys: list[str], at: str) -> DataFrame:
    """(keys, ``at``, window): hashes of all runs of WINDOW words in ``texts``
    (keys, marked); a shorter text is one run. Runs with the start of a sentence
    come in both forms. Runs with fewer than LITERAL_WORDS plain words are left
    out where their start is taken for a name."""
    last = F.greatest(F.size("marked") - WINDOW, F.lit(0))
    starts = F.filter(F.transform("marked", lambda w, i: F.when((w >= START) & (w < " "), i)), lambda i: i.isNotNull())
    near = F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(F.least(F.greatest(i - WINDOW + 1, F.lit(0)), last), F.least(i, last)))))
    forms = texts.select(*keys, last.alias("last"), near.alias("near"), template(F.col("marked")).alias("plain"), template(F.col("marked"), True).alias("named"))
    run = lambda words, i: F.slice(words, i + 1, WINDOW)
    row = lambda words: lambda i: F.struct(i.alias(at), F.xxhash64(run(words, i)).alias("window"))
    telling = F.filter("near", lambda i: F.size(F.filter(run("named", i), lambda w: w >= " ")) >= LITERAL_WORDS)
    return forms.select(*keys, F.inline(F.concat(F.transform(F.sequence(F.lit(0), "last"), row("plain")), F.transform(telling, row("named")))))


def consistent(item: Column, document: Column, shift: Column, ats: Column) -> Column:
    """Whether equal values of an item stand for equal values of the document
    that it is laid over, from the first to the last window found."""
    first, length = F.array_min(ats), F.array_max(ats) - F.array_min(ats) + WINDOW
    pairs = F.zip_with(F.slice(item, first + 1, length), F.slice(document, first + shift + 1, length), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    # The start of a sentence is a name where the item has the same word as a name inside one.
    named = lambda w: (w < START) | F.array_contains(item, F.concat(F.lit(NAME), F.substr(w, F.lit(2))))
    slots = F.filter(pairs, lambda p: (p["a"] < " ") & (p["b"] < " ") & named(p["a"]))
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(F.substr(p["a"], F.lit(2)).alias("a"), F.substr(p["b"], F.lit(2)).alias("b"))))
    return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda p: p["a"])))


def _items(benchmark: DataFrame) -> DataFrame:
    """(item_id, marked, at, window, windows): the windows of every item that
    have enough literal words, and how many it has."""
    marked = benchmark.where("item_id is not null and text is not null").select("item_id", marked_words(F.col("text").cast("string")).alias("marked"))
    rows = windows(marked.select("item_id", "marked", F.col("marked").alias("words")), ["item_id", "words"], "at").withColumnRenamed("words", "marked")
    literal = F.size(F.filter(F.slice(template(F.col("marked")), F.col("at") + 1, WINDOW), lambda w: w >= " "))
    rows = rows.where(literal >= LITERAL_WORDS)
    counts = rows.groupBy("item_id").agg(F.count_distinct("at").alias("windows"))
    return tables.stored(rows.join(counts, "item_id"), "benchmark-windows")


def find_leaks(docs: DataFrame, benchmark: DataFrame, share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, share): benchmark items found in documents.

    An item is found if at least ``share`` of its windows occur in a document,
    in places where its values were replaced consistently. Items repeat if their ids do;
    items with fewer than three literal words in every window can't be found.
    An item shorter than a window is found in an equal text only. Null and
    empty texts hold nothing, and rows without an id take no part.
    """
    items = _items(benchmark)
    lookup = tables.small(items.select("item_id", "at", "window", "windows"), BROADCAST_ROWS)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    # The words are a column of their own, or every window would parse the text again.
    found = windows(texts.select("doc_id", marked_words(F.col("text")).alias("marked")), ["doc_id"], "place")
    # Repeated phrases count each time here, so this lets through all pairs in question and some more.
    likely = found.join(lookup, "window").groupBy("doc_id", "item_id", "windows").agg(F.count("*").alias("n"))
    likely = tables.stored(likely.where(F.col("n") >= share * F.col("windows")).select("doc_id", "item_id"), "likely-leaks")

    # The few documents in question are read again, with the values.
    wanted = tables.small(likely.select("doc_id").distinct(), BROADCAST_ROWS)
    document = tables.stored(texts.join(wanted, "doc_id", "left_semi").select("doc_id", marked_words(F.col("text")).alias("words")), "likely-documents")
    again = windows(document.select("doc_id", F.col("words").alias("marked")), ["doc_id"], "place")
    # One element per way to lay an item over a document.
    laid = (
        again.join(lookup, "window")
        .join(tables.small(likely, BROADCAST_ROWS), ["doc_id", "item_id"], "left_semi")
        .groupBy("doc_id", "item_id", "windows", (F.col("place") - F.col("at")).alias("shift"))
        .agg(F.collect_set("at").alias("ats"))
        .groupBy("doc_id", "item_id", "windows")
        .agg(F.collect_list(F.struct("shift", "ats")).alias("ways"))
        .where(F.size(F.array_distinct(F.flatten("ways.ats"))) >= share * F.col("windows"))
    )
    item = items.select("item_id", "marked").dropDuplicates(["item_id"])
    both = laid.join(item, "item_id").join(document, "doc_id")
    # Only windows of consistent ways count, each once.
    sound = F.filter("ways", lambda way: consistent(F.col("marked"), F.col("words"), way["shift"], way["ats"]))
    covered = F.size(F.array_distinct(F.flatten(F.transform(sound, lambda way: way["ats"]))))
    shares = both.select("doc_id", "item_id", (covered / F.col("windows")).alias("share"))
    return shares.where(F.col("share") >= share).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leak_id")).distinct()
    leaks = tables.small(tables.stored(leaks, "leaks"), BROADCAST_ROWS)
    return docs.join(leaks, docs["doc_id"] == leaks["_leak_id"], "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_leaks(tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark"))
