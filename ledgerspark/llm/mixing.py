"""Mix sources to target weights: a corpus of fixed-length blocks in which every
source has the share that its weight asks for.

* The words of each source form one stream, document after document, which is
  packed into blocks of BLOCK words. The last block of a source may be shorter.
* The mix has as many slots as its sources have draws to make. Output shards are
  runs of slots. Every slot draws its source at random, so the number of blocks
  that a shard takes from each source is multinomial, under the condition that
  all shards together give each source exactly its draws.
* A source's draws go through its blocks in a pseudorandom order, which is new
  in every pass over the source. Blocks and slots meet in a join by block number.

The random orders are keyed permutations of the numbers below n, computed from
the number alone: nothing is sorted or kept, and a repeated run, or a task that
is done again, gives the same mix. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm import tables

BLOCK = 512  # words
SHARD = 1024  # slots
WEIGHTS = (5, 2, 1)
REPEATS = 3  # passes over a source at most
ROUNDS = 40
BUCKET_WORDS = 1 << 16
CELLS = 4096
SOURCES = 100_000  # so many sources are broadcast at most
WHITE_SPACE = "[ \\t-\\r]+"


def shuffled(x: Column, n: Column, *seed: Column) -> Column:
    """Where ``x`` goes in a pseudorandom permutation of 0 to n - 1.

    The swap-or-not shuffle: each round pairs every number with another and
    swaps the pair or not, by a hash that both have in common."""

    def swap(x: Column, i: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(i, *seed), n) - x, n)
        return F.when(F.pmod(F.xxhash64(F.greatest(x, partner), i, *seed), F.lit(2)) == 0, x).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def with_targets(sources: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``sources`` (source, source_size) with number and target of each.

    Sources in the order of their code points, null last, take ``weights`` in
    turn and share the size of all sources by them. No target is above
    ``repeats`` times the source's size; what is cut goes to the others by weight.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1)
    rows = sources.withColumn("source_no", number).withColumns({"_weight": weight, "_most": repeats * F.col("source_size")})
    # The first to reach their limit come first. What a unit of weight gets once
    # all before a row are at their limit is highest where the limits end.
    by_limit = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    taken = F.coalesce(F.sum("_most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("_weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn("_unit", (F.sum("source_size").over(everything) - taken) / left)
    unit = F.max("_unit").over(everything)
    return rows.withColumn("target", F.least(F.col("_most").cast("double"), F.col("_weight") * unit)).drop("_weight", "_most", "_unit")


def with_draws(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """Sources with targets, and the blocks that each has, the draws that it
    makes, the number of the first one, and how many words the last one takes."""
    size, words = F.col("source_size"), F.round("target").cast("long")
    some = F.greatest(size, F.lit(1))
    rest = words % some  # of a pass that isn't completed; it begins with full blocks
    blocks, last = F.ceil(size / block), F.ceil(rest / block)
    rows = sources.withColumns({
        "blocks": blocks,
        "draws": F.floor(words / some) * blocks + last,
        "last_words": F.when(rest > 0, rest - (last - 1) * block).otherwise(F.lit(block)),
    })
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("first_draw", F.coalesce(F.sum("draws").over(so_far), F.lit(0)))


def draw_blocks(sources: DataFrame, shard: int = SHARD, seed: int = 0) -> DataFrame:
    """(shard, slot, source_no, block, words): the block in every slot of the
    mix, and how many of its words are taken."""
    slots = sources.agg(F.sum("draws")).first()[0] or 0
    width = max(1, slots // CELLS)
    # Draws are numbered through all sources. A slot finds the source of its draw
    # among those that share a cell of ``width`` draws.
    first, end = F.col("first_draw"), F.col("first_draw") + F.col("draws")
    cells = sources.where("draws > 0").withColumn("cell", F.explode(F.sequence(F.floor(first / width), F.floor((end - 1) / width))))
    drawn = sources.sparkSession.range(slots).withColumn("draw", shuffled(F.col("id"), F.lit(slots), F.lit(seed)))
    found = drawn.withColumn("cell", F.floor(F.col("draw") / width)).join(tables.small(cells, SOURCES), "cell").where((F.col("draw") >= first) & (F.col("draw") < end))
    turn = F.col("draw") - first
    place, passes = turn % F.col("blocks"), F.floor(turn / F.col("blocks"))
    # The last block may be short, so it ends every pass.
    others = F.greatest(F.col("blocks") - 1, F.lit(1))
    block = F.when(place == F.col("blocks") - 1, place).otherwise(shuffled(place, others, F.lit(seed), F.col("source_no"), passes))
    return found.select(
        F.floor(F.col("id") / shard).alias("shard"),
        (F.col("id") % shard).alias("slot"),
        "source_no",
        block.alias("block"),
        F.when(F.col("draw") == end - 1, F.col("last_words")).alias("words"),
    )


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), WHITE_SPACE), "")


def pack_blocks(docs: DataFrame, sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """(source_no, block, pieces) from ``docs`` (source_no, source_size, doc_id,
    text): pieces lists the documents in a block in order, each with the words
    before it in the block (``at``), their number and their text. ``sizes`` has the
    same documents with their ``size`` instead of the text."""
    bucket = F.pmod(F.xxhash64("doc_id"), F.ceil((F.col("source_size") + 1) / BUCKET_WORDS))
    # Texts are split into words once, where they are put in order.
    texts = docs.withColumn("bucket", bucket).repartition("source_no", "bucket").withColumn("words", words_of(F.col("text")))
    texts = texts.select("source_no", "bucket", "doc_id", F.xxhash64("text").alias("hash"), "words", F.size("words").alias("size"))
    placed = tables.running_total(texts, "source_no", "bucket", ["doc_id", "hash"], F.col("size"), "start", sizes.withColumn("bucket", bucket))
    start, end = F.col("start"), F.col("start") + F.col("size")

    def piece(number: Column) -> Column:
        first = F.greatest(number * block, start)
        n = (F.least((number + 1) * block, end) - first).cast("int")
        text = F.array_join(F.slice("words", (first - start + 1).cast("int"), n), " ")
        return F.struct(number.alias("block"), F.struct((first - number * block).cast("int").alias("at"), F.col("doc_id"), n.alias("words"), text.alias("text")).alias("piece"))

    parts = F.transform(F.sequence(F.floor(start / block), F.floor((end - 1) / block)), piece)
    # A filter on the size would be moved up to the scan, and the texts split twice.
    pieces = placed.select("source_no", F.inline(F.when(F.col("size") > 0, parts)))
    return pieces.groupBy("source_no", "block").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, repeats: int = REPEATS, block: int = BLOCK, shard: int = SHARD, seed: int = 0) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(slots, sources, sizes) of a mix of ``docs`` (doc_id, source, text).

    ``slots`` has one row per block of the mix: shard, slot, source_no and
    ``pieces``, whose texts make up the block. ``sources`` has source, source_no,
    source_size and target, in words. ``sizes`` has the size of each document and
    the facts of its source.

    Sources take exactly their target, rounded to whole words. No document is
    taken more than ``repeats`` times. Null and empty texts have no words and are
    in no block; a null source is a source of its own; repeated rows are mixed as
    often as they occur; a null doc_id is kept. Without words the mix is empty.
    """
    sizes = tables.stored(docs.select("doc_id", "source", F.size(words_of(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = tables.stored(with_draws(with_targets(sources, weights, repeats), block), "mix-sources")
    sizes = with_source(sizes, sources)
    blocks = pack_blocks(with_source(docs.select("doc_id", "source", "text"), sources), sizes, block)
    slots = draw_blocks(sources, shard, seed).join(blocks, ["source_no", "block"])
    # Only the last draw of a source has a number of words to stop at.
    inside = F.filter("pieces", lambda p: p["at"] < F.col("words"))
    room = lambda p: (F.col("words") - p["at"]).cast("int")
    text = lambda p: F.call_function("substring_index", p["text"], F.lit(" "), room(p))
    cut = F.transform(inside, lambda p: p.withField("text", text(p)).withField("words", F.least(p["words"], room(p))))
    pieces = F.when(F.col("words").isNull(), F.col("pieces")).otherwise(cut)
    return slots.select("shard", "slot", "source_no", pieces.alias("pieces")), sources, sizes


def with_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """``docs`` with number, size and target of their source."""
    facts = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    return docs.join(tables.small(facts, SOURCES), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document are in the mix of all documents."""
    slots, sources, sizes = mix(tables.read(spark, root, "documents"))
    none = F.lit(0).cast("long")
    # Counted in the texts of the mix.
    pieces = slots.select("source_no", F.explode("pieces").alias("piece"))
    taken = pieces.select("piece.doc_id", "source_no", none.alias("size"), F.size(F.split("piece.text", " ")).cast("long").alias("taken"))
    rows = sizes.select("doc_id", "source_no", "size", none.alias("taken")).unionByName(taken)
    rows = rows.groupBy("doc_id", "source_no").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"))
    facts = tables.small(sources.select("source_no", "source", "source_size", "target"), SOURCES)
    return rows.join(facts, "source_no").select("doc_id", "size", "source_size", "target", "taken", "source")
