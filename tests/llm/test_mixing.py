"""Mixes of sources: targets, fixed-length blocks, repeats. Texts are made up."""

import collections

import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import mixing


def documents(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    return df.withColumns({"words": F.lit("x"), "start": F.lit(1), "block": F.lit(2)})


def shares(sizes, weights=(5, 2, 1), repeats=3):
    """Targets by resharing what sources can't take, step by step."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in order if s not in full]
        unit = left / sum(weight[s] for s in open_) if open_ else 0
        above = [s for s in open_ if weight[s] * unit > repeats * sizes[s]]
        if not above:
            return full | {s: weight[s] * unit for s in open_}
        for s in above:
            full[s] = float(repeats * sizes[s])
            left -= full[s]


def test_numbers_are_shuffled_without_loss(spark):
    for n in (1, 2, 3, 64, 1000):
        found = spark.range(n).select(mixing.shuffled(F.col("id"), F.lit(n), F.lit(7)).alias("to"))
        order = [r.to for r in found.collect()]
        assert sorted(order) == list(range(n))
    assert sum(a < b for a, b in zip(order, order[1:])) == pytest.approx(n / 2, abs=60)


def test_sources_take_their_targets_in_full_blocks(spark):
    rows = [(None, "b", "no id"), (1, None, "a b c"), (2, "a", None), (3, "a", ""), (4, "a", " \n "), (5, "c", "one"), (5, "c", "one")]
    rows += [(i, "abcde"[i % 5], " ".join(f"w{i}.{k}" for k in range(i % 37))) for i in range(10, 200)]
    rows.append((200, "d", "\n".join(f"long{k}" for k in range(5000))))
    docs = documents(spark, rows)
    slots, sources, _ = mixing.mix(docs, block=50, shard=8)
    slots = [r.asDict(True) for r in slots.collect()]
    again, _, _ = mixing.mix(docs.repartition(5), block=50, shard=8)
    key = lambda r: (r["shard"], r["slot"])
    assert sorted(slots, key=key) == sorted((r.asDict(True) for r in again.collect()), key=key)

    sizes, size, text = collections.Counter(), collections.Counter(), {}
    for doc, source, words in rows:
        sizes[source] += len((words or "").split())
        size[doc] += len((words or "").split())
        text[doc] = (words or "").split()
    want = shares(sizes)
    facts = {r.source_no: r for r in sources.collect()}
    assert {r.source: r.target for r in facts.values()} == pytest.approx(want)

    taken, used, lengths = collections.Counter(), collections.Counter(), collections.defaultdict(list)
    for slot in slots:
        at = 0
        for piece in slot["pieces"]:
            words = piece["text"].split(" ")
            assert piece["at"] == at and len(words) == piece["words"]
            at += len(words)
            source = facts[slot["source_no"]].source
            taken[source] += len(words)
            used[piece["doc_id"]] += len(words)
            joined = " ".join(text[piece["doc_id"]])
            assert piece["text"] in joined
        lengths[slot["source_no"]].append(at)
    assert {s: taken[s] for s in sizes} == {s: round(want[s]) for s in sizes}
    assert all(used[d] <= 3 * size[d] for d in size)
    for source, found in lengths.items():
        # The end of the source, once a pass, and the last draw may be shorter.
        assert max(found) <= 50 and sum(n < 50 for n in found) <= 4
    positions = sorted(map(key, slots))
    assert positions == [(i // 8, i % 8) for i in range(len(slots))]


def test_shards_mix_their_sources(spark):
    rows = [(i, "ab"[i % 2], "w " * 100) for i in range(400)]
    slots, _, _ = mixing.mix(documents(spark, rows), weights=(3, 1), block=10, shard=100)
    counts = slots.groupBy("shard").agg(F.avg((F.col("source_no") == 0).cast("int")).alias("share")).collect()
    assert len(counts) == 40 and all(0.55 < r.share < 0.95 for r in counts)


def test_tables_without_words_give_an_empty_mix(spark):
    for rows in ([], [(1, "a", None), (2, None, " ")]):
        slots, sources, _ = mixing.mix(documents(spark, rows))
        assert slots.count() == 0 and all(r.target == 0 for r in sources.collect())


def test_every_document_is_reported(spark, tmp_path):
    documents(spark, [(1, "a", "x y"), (2, "b", None), (3, None, "z")]).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in mixing.mixed_documents(spark, str(tmp_path)).collect()}
    assert {d: (r.size, r.source_size) for d, r in found.items()} == {1: (2, 2), 2: (0, 0), 3: (1, 1)}
    # Targets of 2.5, 0 and 0.5 words; halves are rounded up.
    assert {d: r.taken for d, r in found.items()} == {1: 3, 2: 0, 3: 1}
