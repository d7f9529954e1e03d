"""Training-data operators against libraries, brute force and held-out rows.
All texts are made up for the tests."""

import base64
import collections
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerspark.llm import byte_bpe, decontamination, language_model, licenses, line_templates, near_duplicates, nearest, quality, token_counts, warc
from ledgerspark.session import work_dir

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
PIECES = ["the", " ", "  ", "\n", "é", "日本", "🙂", "12", "'s", "<|endoftext|>", "\xa0", "!!", "ing", "x" * 40, "\r\n"]
ODD = [(None, "a b c"), (1, None), (2, ""), (3, " \n "), (4, "one"), (4, "one"), (5, "word " * 30_000)]


def texts(n=300):
    draw = random.Random(5)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14))) for _ in range(n)]


def docs(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"n_chars": F.length("text").cast("long"), "label": F.lit(1), "component": F.lit("x"), "row": F.lit(2)})


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    counter = token_counts.CountingTransducer(open(path, encoding="utf-8").read())
    for text in texts():
        want = len(library.encode(text).ids)
        assert [counter.count(text, size) for size in (10**6, 1, 5)] == [want] * 3, text
    found = token_counts.with_token_counts(docs(spark, ODD), path).collect()
    assert [r.n_tokens for r in found] == [len(library.encode(t or "").ids) for _, t in ODD]


def test_tokens_that_stay_apart_are_those_the_merge_loop_keeps():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counter = token_counts.CountingTransducer(open(path, encoding="utf-8").read())
    tokens = sorted(counter.tokens)
    draw = random.Random(3)
    seen = set()
    for _ in range(20_000):
        joined = draw.choice(tokens) + draw.choice(tokens)
        cut = draw.randrange(1, len(joined))
        pair = [joined[:cut], joined[cut:]]
        if all(counter.merged(part) == [part] for part in pair):
            apart = counter.merged(joined) == pair
            assert counter.stay_apart(*pair) == apart, pair
            seen.add(apart)
    assert counter.in_order and seen == {True, False}


def test_token_ids_equal_the_library_and_decode(spark):
    import tiktoken

    path = f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken"
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    vocabulary = byte_bpe.load_vocabulary(spark, path)
    assert sorted(vocabulary.value.hash.slots) == list(range(len(ranks)))
    rows = [*ODD, *enumerate(texts(), 10)]
    for df in (byte_bpe.with_round_trip(docs(spark, rows), vocabulary), byte_bpe.with_decoded(byte_bpe.with_token_ids(docs(spark, rows), vocabulary), vocabulary)):
        for r in df.collect():
            assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(r.text or "")
            assert bytes(r.decoded) == (r.text or "").encode()


@pytest.mark.parametrize("chunk", [near_duplicates.CHUNK_SHINGLES, 150])
def test_near_duplicate_groups_equal_brute_force(spark, chunk):
    draw = random.Random(3)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(60)] for _ in range(6)]
    rows = []
    for i in range(90):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(60)] = f"n{draw.randint(0, 9999)}"
        rows.append((i + 10, " ".join(words)))
    rows += [(1, None), (2, ""), (3, "one"), (4, "One ")]
    sets = {i: (lambda w: {*zip(w, w[1:])} or {*w})((t or "").lower().split()) for i, t in rows}
    first = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]) and first[b] < first[a]:
                    first[a], changed = first[b], True
    found = near_duplicates.near_duplicate_groups(docs(spark, rows), 2, 80, chunk).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
    assert near_duplicates.near_duplicate_groups(docs(spark, [(None, "a b")])).first().kept
    assert near_duplicates.near_duplicate_groups(docs(spark, [])).count() == 0


def test_recurring_lines_stay_in_their_first_document_only(spark):
    shared = "This page was printed on day {} of the year by our server"
    rows = [(i, " ".join(str(w) * i for w in "abcdefgh") + "\n" + shared.format(i)) for i in range(1, 6)] + ODD[:1]
    found = {r.doc_id: r for r in line_templates.drop_recurring_lines(docs(spark, rows)).collect()}
    assert [found[i].dropped_lines for i in range(1, 6)] == [0, 1, 1, 1, 1]
    assert found[3].text == rows[2][1].split("\n")[0] and found[None].text == "a b c"
    assert line_templates.drop_recurring_lines(docs(spark, ODD)).count() == len(ODD)
    assert line_templates.drop_recurring_lines(docs(spark, [])).count() == 0


def test_a_passage_of_two_documents_stays_in_the_first(spark):
    passage = " ".join(f"{a}{b}" for a in "abcdefgh" for b in "stuvwxy")
    rows = [(1, "the first text has a beginning\n" + passage), (2, passage + "\nanother text ends in its own way")]
    found = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "another text ends in its own way"}


def test_copies_leave_no_short_lines_behind(spark):
    text = "Menu\n\nthis long line is in all of the copies\n\nRead more"
    own = "this long line is in all of the copies\nroses are red\nviolets are blue"
    rows = [(1, text), (2, text), (3, text), (4, text.replace("Menu", "").replace("Read more", "")), (5, own), (6, "Menu\n\nRead more"), *ODD[:1]]
    found = corpus_pipeline.drop_repeated_lines(spark, docs(spark, rows), "").collect()
    assert {r.doc_id: r.text for r in found} == {1: text, 5: "roses are red\nviolets are blue", 6: rows[5][1], None: "a b c"}
    assert {r.doc_id: r.n_chars for r in found}[5] == 30


def test_reparameterised_questions_are_found(spark):
    items = spark.createDataFrame([(7, "Yesterday Ann had 5 apples and gave 3 km of road to Ann before the long walk"), (8, None)], "item_id long, text string")
    question = "So. Yesterday {} had 7 apples and gave 12 km of road to {} before the long walk again"
    rows = [(10, question.format("Tom", "Tom")), (11, question.format("Tom", "Bob")), *ODD]
    assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs(spark, rows), items).collect()] == [(10, 7)]
    assert decontamination.without_leaks(docs(spark, rows), items).count() == len(rows) - 1


def test_repeated_phrases_are_no_leak_and_a_lookalike_hides_none(spark):
    form = "yesterday old {} had 5 apples and gave 3 km of road to {} before the long walk"
    items = spark.createDataFrame([(7, form.format("Ann", "Ann"))], "item_id long, text string")
    real, other = form.format("Tom", "Tom"), form.format("Tom", "Bob")
    rows = [(1, "we spoke to Ann before the long walk. " * 30), (2, f"{real} . {other}"), (3, f"{other} . {real}"), (4, other)]
    assert sorted(r.doc_id for r in decontamination.find_leaks(docs(spark, rows), items).collect()) == [2, 3]


def test_names_that_start_sentences_may_be_replaced(spark):
    form = "{0} has 3 apples. {0} gives 1 apple to {1}. {0} buys 4 apples. How many apples does {2} have?"
    items = spark.createDataFrame([(7, form.format("Tom", "Sara", "Tom"))], "item_id long, text string")
    rows = [(1, form.format("Ben", "Lucy", "Ben")), (2, form.format("Ben", "Lucy", "Max"))]
    assert [r.doc_id for r in decontamination.find_leaks(docs(spark, rows), items).collect()] == [1]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark):
    draw = random.Random(1)
    tongues = [[a + b for a in "bdfgk" for b in ("ing", "the", "ors")], [a + b for a in "lmnpr" for b in ("eux", "ion", "que")]]
    rows = [(i, " ".join(draw.choice(tongues[i % 2]) for _ in range(40))) for i in range(200)]
    model = language_model.train(docs(spark, rows[:150]))
    units = np.arange(len(model.share))
    for last, before in ((0, 0), (len(units) - 1, 5), (7, len(units) - 2)):
        context = [np.full(len(units), c) for c in (last, before)]
        gains = language_model.gains(model.vectors, model.norms, units, *context)
        assert np.isclose((model.share * gains).sum(), 1)
    held = language_model.score_texts(docs(spark, rows[150:]), model).collect()
    assert sum(r.score > r.base_score for r in held) >= 45
    odd = language_model.score_texts(docs(spark, ODD), model).collect()
    assert sorted(r.n_tokens for r in odd) == sorted(len((t or "").split()) + 1 for _, t in ODD)


def test_the_word_before_decides_which_word_is_likely(spark):
    draw = random.Random(4)
    pairs = [("red", "apple"), ("old", "maple"), ("big", "purple"), ("wet", "people")]  # one ending for all second words
    rows = [(i, " ".join(w for _ in range(30) for w in draw.choice(pairs))) for i in range(400)]
    model = language_model.train(docs(spark, rows))
    right, wrong = language_model.score_texts(docs(spark, [(1, "red apple old maple"), (2, "red maple old apple")]), model).orderBy("doc_id").collect()
    assert np.isclose(right.base_score, wrong.base_score) and right.score > wrong.score + 1


def test_nearest_neighbours_reach_the_recall_of_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 24))
    vectors[300:] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (None, [1.0] * 24)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 400, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        hits += len({*found[q]} & {*[i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]})
    assert len(found) == 20 and hits >= 90


def test_archives_give_back_every_page(spark):
    rows = [(i, f"http://example.org/{i}", None if i % 7 == 0 else f"<p>page {i % 10}</p>" * 50) for i in range(1, 60)] + [(None, None, "x")]
    path = f"{work_dir(spark, 'test-archives')}/files"
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    last = {}
    for i, _, html in rows[:-1]:
        last[html or ""] = max(i, last.get(html or "", 0))
    for r in warc.read_archives(spark, path).where("page_id is not null").collect():
        html = rows[r.page_id - 1][2] or ""
        want = None if last[html] == r.page_id else last[html]
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(html), digest, want)
    assert warc.read_archives(spark, path).count() == len(rows)


def test_license_notices_are_told_apart(spark):
    lines = ["Licensed under CC BY-NC 4.0.", "Licensed under CC BY 4.0.", "x\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 2.", "a driving licence is needed"]
    found = licenses.license_notices(docs(spark, [*enumerate(lines, 10), *ODD])).collect()
    assert {r.doc_id: r.license for r in found} == {10: "CC-BY-NC-4.0", 11: "CC-BY-4.0", 12: "MIT", 13: "GPL-2.0"}


def test_wrapped_and_neighbouring_license_notices_are_all_found(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal"
    bsd = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:"
    gpl = "x\n * it under the terms of the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License, or"
    both = "Licensed under the MIT License or the Apache License, Version 2.0."
    far = "Licensed under CC BY 4.0. " + "and so on " * 9_000 + "Licensed under CC BY-SA 4.0."
    found = licenses.license_notices(docs(spark, [*enumerate([mit, bsd, gpl, both, far], 10), *ODD])).collect()
    assert sorted((r.doc_id, r.line, r.license) for r in found) == [
        (10, 0, "MIT"),
        (11, 0, "BSD-3-Clause"),
        (12, 1, "GPL-2.0"),
        (13, 0, "Apache-2.0"),
        (13, 0, "MIT"),
        (14, 0, "CC-BY-4.0"),
        (14, 0, "CC-BY-SA-4.0"),
    ]
    assert {r.notice for r in found if r.doc_id in (10, 11)} == {mit, bsd}


def test_added_and_following_words_decide_which_license_a_notice_names():
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
        "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n"
        "{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AS IS"
    )
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted{}.\n\nTHE SOFTWARE IS PROVIDED AS IS"
    cases = {
        gnu.format(""): ["GPL-3.0"],
        gnu.format("Lesser "): ["LGPL-3.0"],
        gnu.format("Affero "): ["AGPL-3.0"],
        "Licensed under the GNU General Public License (GPL), version 3.": ["GPL-3.0"],
        bsd.format(""): ["BSD-2-Clause"],
        bsd.format("3. Neither the name of the holder may be used to endorse products.\n"): ["BSD-3-Clause"],
        "Licensed under the BSD 3-Clause License. This software is provided as is.": ["BSD-3-Clause"],
        isc.format(""): ["0BSD"],
        isc.format(", provided that the above copyright notice appears in all copies"): ["ISC"],
        "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "This is not licensed under the MIT License.": [],
        "It isn't released under the terms of the MIT License.": [],
        "MIT: released under the license.": [],
        "We do not. Licensed under the MIT License.": ["MIT"],
    }
    assert {text: [row[1] for row in licenses.notices(text)] for text in cases} == cases


def test_quality_is_learned_from_labels(spark, sf001):
    found = quality.document_quality(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in found) >= 0.9 * len(found)
    model = quality.train(docs(spark, ODD), spark.createDataFrame([(1, 1), (None, 0)], "doc_id long, quality int"), [])
    assert all(0 <= r.quality_score <= 1 for r in quality.with_quality(docs(spark, ODD), model, []).collect())


def test_a_model_without_training_text_scores_every_document(spark, tmp_path):
    rows = docs(spark, [(1, "a b"), (2, None)])
    for given, want in ((rows, {(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)}), (rows.limit(0), set())):
        model = language_model.train(rows.limit(0))
        assert {tuple(r) for r in language_model.score_texts(given, model).collect()} == want
    rows.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert language_model.document_log_probabilities(spark, str(tmp_path)).count() == 0


def test_round_trip_replaces_columns_of_the_same_name(spark):
    vocabulary = byte_bpe.load_vocabulary(spark, f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    given = docs(spark, [(1, "a b")]).withColumns({"decoded": F.lit(3), "token_ids": F.lit("x")})
    assert byte_bpe.with_round_trip(given, vocabulary).first().decoded == b"a b"
