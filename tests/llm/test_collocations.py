"""Phrases against a count of every run of words. Texts are made up."""

import collections
import random
import re

import numpy as np

from ledgerspark.llm import collocations


def expected(rows, longest, count, contained, top):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^ \t]+", piece)]
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[i : i + size])] += 1
    found = []
    for lang, seen in counts.items():
        n = sum(v for p, v in seen.items() if len(p) == 1)
        often = {p: a for p, a in seen.items() if len(p) > 1 and a >= count}
        inside = {q for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= contained * often[q := p[i : i + k]]}
        rows = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), seen[p[:k]], seen[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def texts():
    draw = random.Random(8)
    words = ["New", "york", "city", "the", "of", "THE", "é", "a\xa0b", "\x1cc", "state", "x" * 300]
    rows = [(None, None), ("en", None), ("en", ""), ("en", "..."), ("en", " \t\n"), ("fr", "single")]
    for _ in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(draw.randint(0, 60)))
        rows.append((draw.choice(["en", "en", "de", "und", None]), text + "in New York City " * draw.randint(0, 2)))
    return rows + rows[-5:]


def test_phrases_equal_a_count_of_all_runs(spark, monkeypatch):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as chunk", "'x' as n", "2 as id")
    for contained, top in ((100, 2000), (60, 7)):
        found = collocations.collocations(docs, count=12, contained=contained, top=top).collect()
        assert sorted(map(tuple, found)) == expected(rows, 5, 12, contained, top)
    assert collocations.collocations(docs, count=10**6).count() == 0
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    """Neither words nor phrases break where a part ends."""
    import pyarrow as pa

    text = "alpha beta gamma. " * 200 + "delta" * 50
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": [text]})
    whole = next(collocations._chunk(0, [batch])).to_pylist()
    monkeypatch.setattr(collocations, "PART_BYTES", 7)
    assert next(collocations._chunk(0, [batch])).to_pylist() == whole
    assert whole[0]["words"] == ["alpha", "beta", "gamma", "delta" * 50]


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(2)
    ids = np.concatenate([draw.integers(-1, 40, 60_000), draw.integers(-1, 5000, 20_000), [-1, 7]])
    want = collections.Counter((a, b) for a, b in zip(ids[:-1].tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
    a, b, n = collocations.count_pairs(ids)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want and len(a) == len(want)
    assert [len(c) for c in collocations.count_pairs(np.array([-1, 3]))] == [0, 0, 0]


def test_parts_of_a_language_add_up(spark, monkeypatch):
    """Words and pairs keep apart when a language is dealt into many parts."""
    monkeypatch.setattr(collocations, "PART_WORDS", 150)
    rows = texts()
    found = collocations.collocations(spark.createDataFrame(rows, "lang string, text string").repartition(5), count=12).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, 12, 100, 2000)


def test_pairs_of_a_chunk_travel_in_one_small_block_for_each_part():
    import pyarrow as pa

    ids = np.minimum(np.random.default_rng(4).zipf(1.3, 200_000), 20_000) - 2
    batch = pa.RecordBatch.from_pydict({"chunk": [7], "lang": ["en"], "parts": [4], "ids": [collocations.packed(ids)]})
    blocks = next(collocations._pair_blocks([batch]))
    assert blocks.column("part").to_pylist() == [0, 1, 2, 3]
    a, b, n, sizes = collocations.unpacked_pairs(blocks.column("pairs"))
    want = collections.Counter((a, b) for a, b in zip(ids[:-1].tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want and sum(sizes) == len(want)
    assert sum(map(len, blocks.column("pairs").to_pylist())) < 4 * len(want)
