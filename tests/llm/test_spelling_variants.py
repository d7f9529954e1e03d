"""Spelling variants against all pairs of a small vocabulary of made-up words."""

import random

from ledgerspark.llm import spelling_variants as sv


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, ratio):
    around = {w: [v for v in words if near(w, v)] for w in words}
    forms = {}
    for w in words:
        best = min(around[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= ratio * words[w] else None
    rows = []
    for w, form in forms.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, form, root, words[w], len(around[w]), words[form] if form else None))
    return sorted(rows)


def vocabulary():
    draw = random.Random(4)
    words = {}
    for _ in range(60):
        word = "".join(draw.choice("abcé") for _ in range(draw.randint(1, 14)))
        for _ in range(8):
            words[word] = draw.choice([2, 3, 30, 400, 5000])
            at = draw.randrange(len(word) + 1)
            word = (word[:at] + draw.choice(["", "a", "bß"]) + word[at + draw.randint(0, 1) :]) or "a"
    words |= {"ab" * 300: 5, "ab" * 299 + "a": 90, "𝒳yzzy": 7, "𝒴yzzy": 70}
    return words


def test_variants_equal_those_of_all_pairs(spark):
    words = vocabulary()
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    for most in (4096, 3):  # whole groups, and groups split down to single letters
        found = sv.with_variants(df, ratio=10, most=most).collect()
        assert sorted(map(tuple, found)) == expected(words, 10)


def test_large_groups_share_no_index(spark):
    """Words that only differ in one place, more than an index takes at once."""
    words = {f"same{chr(0x4E00 + i)}ending": i + 1 for i in range(3000)}
    found = sv.with_variants(spark.createDataFrame(list(words.items()), "word string, n long"), most=1000)
    assert {r.n_near for r in found.collect()} == {2999}


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Letters letters LETTERS", None, "", "lettérs, lettérs; short short", "x" * 50_000 + " " + "x" * 50_000, "Élevage élevage Élevage", "once-only"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in sv.count_words(docs).collect()}
    assert found == {"letters": 3, "lettérs": 2, "x" * 50_000: 2, "Élevage": 2}
    assert sv.spelling_variants(docs).count() == 4
    assert sv.spelling_variants(docs.limit(0)).count() == 0
