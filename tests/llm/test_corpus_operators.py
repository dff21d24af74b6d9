"""Corpus operators against brute force on small tables with odd rows. All texts are made up."""

import hashlib
import os
import random
import re
from itertools import combinations

import pytest
import sentencepiece
from pyspark.sql import functions as F

from stockledger.llm import histogram_shards
from stockledger.llm import pseudonyms as P
from stockledger.llm.benchmark_matches import edit_distances, with_benchmark_matches
from stockledger.llm.class_language_models import fit_toxicity, with_toxicity
from stockledger.llm.components import connected_components
from stockledger.llm.histogram_shards import into_shards
from stockledger.llm.licence_rules import find_licences, with_licences
from stockledger.llm.near_duplicates import near_duplicates
from stockledger.llm.piece_tokens import with_piece_tokens
from stockledger.llm.quality_outliers import judge_quality
from stockledger.llm.queries import pseudonym_key
from stockledger.llm.repeated_phrases import remove_repeated_passages
from stockledger.llm.secret_ownership import find_secrets

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, size string"
VOCABULARY = [a + b for a in "bdfgklmn" for b in ("ar", "el", "io", "ou", "un", "é")]


def words(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, empty, null and very long texts, repeated rows, clashing columns."""
    passage = words(1, 70)
    texts = [words(2, 300), words(2, 300), f"{words(2, 300)} extra", f"{words(3, 40)}\n{passage}\t{words(4, 60)}"]
    texts += [f"{passage} {words(5, 80)}", "", None, " \n ", "one", words(6, 20000), words(7, 49), passage]
    texts += [words(100 + i, 120) for i in range(30)]
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 2}", "clash", None) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, texts[0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, none, rows):
    first, expected = {}, []
    split = [(row[0], re.findall("[^\x20\x09-\x0d]+", row[1] or "")) for row in rows]
    for doc, found in split:
        for i in range(len(found) - 49):
            if doc is not None:
                key = tuple(found[i : i + 50])
                first[key] = min(first.get(key, doc), doc)
    for doc, found in split:
        cut = {j for i in range(len(found) - 49) if doc is not None and first[tuple(found[i : i + 50])] < doc for j in range(i, i + 50)}
        expected.append((doc, len(found), len(cut), " ".join(w for i, w in enumerate(found) if i not in cut)))
    got = remove_repeated_passages(docs, bucket_bytes=20_000).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert remove_repeated_passages(none).count() == 0


def test_near_duplicates(docs, none, rows):
    def shingles(text):
        found = (text or "").split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = [(row[0], shingles(row[1])) for row in rows if row[0] is not None]
    links = dict.fromkeys(range(len(sets)), 0)
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(sets), 2):
        if a and len(a & b) >= 0.8 * len(a | b):
            links[i] += 1
            links[j] += 1
    got = near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_links) for r in got if r.doc_id is not None) == sorted((sets[i][0], n) for i, n in links.items())
    assert {r.class_id for r in got if r.doc_id in (0, 1, 2)} == {0}
    assert near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_benchmark_matches(spark, docs, none):
    item = words(50, 30)
    edited = item.split()
    edited[10], edited[20] = "changed", "CHANGED"
    texts = [(1, f"Intro, {item.upper()}! End"), (2, f"{words(51, 90)} {' '.join(edited)} tail"), (3, " ".join(item.split()[:12])), (4, None)]
    items = spark.createDataFrame([(9, item), (10, None), (11, "the end")], "item_id bigint, text string")
    got = with_benchmark_matches(spark.createDataFrame(texts, "doc_id bigint, text string"), items).collect()
    found = {r.doc_id: [(m.item_id, m.n_edits) for m in r.matches] for r in got}
    assert found == {1: [(9, 0)], 2: [(9, 2)], 3: [], 4: []}
    match = got[0].matches[0]
    assert texts[0][1][match.start : match.end] == item.upper()
    assert with_benchmark_matches(none, items).count() == 0
    assert with_benchmark_matches(docs, items.limit(0)).where(F.size("matches") > 0).count() == 0


def test_short_benchmark_items_and_scripts_without_spaces(spark):
    texts = [(1, "So: what is GRAVITY? A force."), (2, "what was gravity"), (3, "他说中国的首都是哪一个城市呢。"), (4, "他说中国的首都在哪一个城市呢。"), (5, "首都")]
    items = spark.createDataFrame([(1, "What is gravity?"), (2, "中国的首都是哪一个城市?"), (3, "?")], "item_id bigint, text string")
    got = with_benchmark_matches(spark.createDataFrame(texts, "doc_id bigint, text string"), items).collect()
    assert {r.doc_id: [(m.item_id, m.n_edits, r.text[m.start : m.end]) for m in r.matches] for r in got} == {
        1: [(1, 0, "what is GRAVITY")],
        2: [],
        3: [(2, 0, "中国的首都是哪一个城市")],
        4: [(2, 1, "中国的首都在哪一个城市")],
        5: [],
    }


def test_edit_distances_equal_the_table_method():
    draw = random.Random(3)
    for _ in range(300):
        pattern, text = draw.choices("abc", k=draw.randint(1, 8)), draw.choices("abcd", k=draw.randint(0, 12))
        column, expected = list(range(len(pattern) + 1)), []
        for c in text:
            new = [0]
            for i, p in enumerate(pattern, 1):
                new.append(min(column[i - 1] + (p != c), column[i] + 1, new[i - 1] + 1))
            column = new
            expected.append(column[-1])
        assert edit_distances(pattern, text) == expected


def test_secrets(spark, none):
    # The credentials are made up for this test.
    shared, own = "a1" * 12, "Zx9" + "kQ7w" * 6
    texts = [(i, f'Ä token = "{shared}" x', f"s{i}") for i in range(5)] + [(7, f"see {own} and AKIA{'Q' * 16}", "s1"), (8, None, None), (9, "password: short", "s1")]
    got = {r.doc_id: r.findings for r in find_secrets(spark.createDataFrame(texts, "doc_id bigint, text string, source string")).collect()}
    assert [(f.kind, f.start, f.end, f.owners, f.live) for f in got[0]] == [("assign", 2, 35, 5, False), ("hex", 11, 35, 5, False)]
    assert [(f.kind, f.live) for f in got[7]] == [("random", True), ("access", True)]
    assert got[8] == got[9] == []
    assert find_secrets(none).count() == 0
    # One owner's example in four repositories, and a credential in three.
    copies = [(i, f"token={value}", "s1", f"r{i % most}") for value, most in (("b2" * 12, 4), ("c3" * 12, 3)) for i in range(12)]
    docs = spark.createDataFrame(copies, "doc_id bigint, text string, source string, project string")
    judged = {(f.repositories, f.live) for r in find_secrets(docs, repository=F.col("project")).collect() for f in r.findings}
    assert judged == {(4, False), (3, True)}


def test_licences(spark, none):
    texts = [(1, "Text.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "The license of my car."), (4, None)]
    texts.append((5, "Redistribution and use in source and binary forms, with or without modification, are permitted. Redistributions of source code must retain the above copyright notice. Well. Redistributions in binary form must reproduce the above copyright notice."))
    got = with_licences(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert {r.doc_id: [x.licence for x in r.licences] for r in got} == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: ["BSD-2-Clause"]}
    assert with_licences(none).count() == 0


def test_wrapped_licence_texts():
    mit = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
#
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""
    names = """#
# 3. Neither the name of the copyright holder nor the names of its
#    contributors may be used to endorse or promote products.
"""
    isc = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted."
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    for text, licences in (
        (mit, ["MIT"]),
        (bsd, ["BSD-2-Clause"]),
        (bsd + names, ["BSD-3-Clause"]),
        (isc, ["ISC"]),
        (gpl, ["GPL-3.0"]),
        (apache, ["Apache-2.0"]),
        ("// SPDX-License-Identifier: MIT\nint x;", ["MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)", ["GPL-2.0", "BSD-3-Clause"]),
        ("Code is released under the MIT License\nText is released under CC BY 4.0", ["MIT", "CC-BY-4.0"]),
    ):
        assert [x["licence"] for x in find_licences(text)] == licences
    assert apache[find_licences(apache)[0]["end"] - 8 :] == "License."


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed", ["MPL-2.0"]),
        ("                                 Apache License\n                           Version 2.0, January 2004\n", ["Apache-2.0"]),
        ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n", ["GPL-3.0"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999", ["LGPL-2.1"]),
        ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or\ndistribute this software.", ["Unlicense"]),
        ("This software is provided 'as-is', without any express or implied\nwarranty. In no event. Permission is granted to anyone to use this software for any purpose,", ["Zlib"]),
        ("The code is licensed under MIT.", ["MIT"]),
        ("Licensed under MIT or Apache 2.0", ["MIT", "Apache-2.0"]),
        ("Licensed under either of the Apache License, Version 2.0 or the MIT license, at your option.", ["Apache-2.0", "MIT"]),
        ("SPDX-License-Identifier: apache-2.0 OR mit", ["Apache-2.0", "MIT"]),
        ("It is licensed under MIT-0.", ["MIT-0"]),
        ("Released under the GPLv3", ["GPL-3.0"]),
        ("Released under the GNU GPL version 2 or later", ["GPL-2.0"]),
        ("distributed under the GPL", ["GPL"]),
        ("licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0", ["CC-BY-NC-ND-4.0"]),
        ("This is not licensed under the MIT License.", []),
        ("It isn't released under the Apache License 2.0.", []),
        ("It is no longer available under the MIT license; it is licensed under the ISC license.", ["ISC"]),
        ("It is available under mitigating terms, published under apache rule, and a licence to drive.", []),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.", ["MIT-0"]),
        (
            "Redistribution and use in source and binary forms, with or without modification. Redistributions of source code must retain the above copyright notice. "
            "Redistributions in binary form must reproduce the above copyright notice. All advertising materials mentioning features or use of this software must display this. "
            "Neither the name of the owner.",
            ["BSD-4-Clause"],
        ),
    ],
)
def test_licence_variants(text, licences):
    assert [x["licence"] for x in find_licences(text)] == licences


def test_quality(spark, none, docs):
    good = [(i, words(i, 150 + i), "en", "s") for i in range(200)]
    junk = [(1000, " ".join(w + "###" for w in words(1, 150).split()), "en", "s"), (1001, "same line here\n" * 40, "en", "s"), (1002, None, None, None)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(good + junk, "doc_id bigint, text string, lang string, source string")).collect()}
    assert sum(got[i].kept for i in range(200)) >= 195
    assert not any(got[i].kept for i in (1000, 1001, 1002))
    assert (got[1001].n_dup_lines, got[1001].n_repeat_words, got[1001].base_failed) == (39, 120, True)
    assert judge_quality(none).count() == 0 and judge_quality(docs).count() == docs.count()


def test_quality_of_small_sources(spark):
    schema = "doc_id bigint, text string, lang string, source string"
    large = [(i, words(i, 150 + i), "en", "large") for i in range(300)]
    # Ordinary texts among nearly equal ones: only the whole language shows that they are ordinary.
    small = [(1000 + i, words(i, 150), "en", "small") for i in range(9)] + [(1009, words(9, 440), "en", "small"), (2000, words(5, 300), "fr", "one")]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(large + small, schema)).collect()}
    alike = {r.doc_id: r for r in judge_quality(spark.createDataFrame([*large, (1009, words(9, 440), "en", "large")], schema)).collect()}
    assert abs(got[1009].distance - alike[1009].distance) < 0.5 and all(got[row[0]].kept for row in small)
    alone = judge_quality(spark.createDataFrame(small[:1], schema)).collect()
    assert [(r.distance, r.kept) for r in alone] == [(0.0, True)]


def test_toxicity_on_held_out_texts(spark, none):
    texts = [(i, f"{words(i, 60)} {'grumblefool ' if i % 4 == 0 else ''}{words(i + 5000, 60)}") for i in range(400)]
    docs = spark.createDataFrame([*texts, (999, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in with_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] >= 0.3) == (i % 4 == 0) for i in range(300, 400)) and scores[999] < 0.3
    silent = fit_toxicity(docs, labels.limit(0))
    assert with_toxicity(none, silent).count() == 0 and with_toxicity(docs, silent).where("score >= 0.3").count() == 0


def test_toxicity_of_an_expression_rare_among_millions(spark, monkeypatch):
    draw = random.Random(8)
    texts = [(i, f"{''.join(draw.choices('abcdefghijklmnopqrstuvwxyz ', k=20_000))} grumblefool", 1) for i in range(110)]
    texts += [(i, words(i, 60), 0) for i in range(200, 310)] + [(999, "a zyxquibbleton grumblefool", 1)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int").repartition(4)
    monkeypatch.setattr("stockledger.llm.class_language_models.BLOCK_EXPRESSIONS", 1_000_000, raising=False)
    model = fit_toxicity(docs, docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, f"{words(1, 9)} zyxquibbleton"), (2, f"{words(1, 9)} vwqjxkzpfhyrm")], "doc_id int, text string")
    scores = {r.doc_id: r.score for r in with_toxicity(new, model).collect()}
    assert scores[1] > scores[2]


def test_pseudonyms(spark, none):
    key = b"made up for the test"
    assert sorted(P.permute(i, 97, key, "t") for i in range(97)) == list(range(97))
    # The personal data are made up for this test.
    text = "Ann a.b9@mail.example.com 4539 5787 6362 1486, +1 (017) 555-7713, 97.51.17.173, 2024-02-29; not 4539578763621480, 999.1.1.1, 2024-02-31"
    docs = spark.createDataFrame([(1, text, 0), (2, f"Again: {text}", 0), (3, None, 0), (4, "", 0)], "doc_id int, text string, found int")
    got = {r.doc_id: r for r in P.with_pseudonyms(docs, key).collect()}
    assert got[2].text == f"Again: {got[1].text}" and got[3].text is None and got[4].text == ""
    assert [x.kind for x in got[1].replaced] == ["email", "card", "phone", "ip", "date"]
    assert not any(text[x.start : x.end] in got[1].text for x in got[1].replaced)
    assert P.replace_personal_data(got[1].text, key, back=True)[0] == text
    assert P.with_pseudonyms(none, key).count() == 0


@pytest.mark.parametrize(
    "value",
    ["12/31/1999", "1999/12/31", "31/12/1999", "5551234567", "+49 30 123456", "0171 2345678", "01 23 45 67 89", "+1 (555) 123-4567"],
)
def test_common_dates_and_phone_numbers_are_replaced(value):
    """The values are made up for the test."""
    text = f"call or write {value}, please"
    new, found = P.replace_personal_data(text, b"made up for the test")
    assert [text[x["start"] : x["end"]] for x in found] == [value] and value not in new
    assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
    assert P.replace_personal_data(new, b"made up for the test", back=True)[0] == text


def test_a_session_without_a_key_keeps_a_random_one(spark):
    key = pseudonym_key(spark)
    assert len(key) == 64 and pseudonym_key(spark) == key


def test_pseudonyms_of_values_next_to_other_digits():
    # The personal data are made up for this test.
    card, phone, date = "4539 5787 6362 1486", "555-123-4567", "2024-01-31"
    for text, values in (
        (f"{card} 12/26", [card]),
        (f"{card} 123", [card]),
        (f"17 {card}", [card]),
        (f"123 {card} 9", [card]),
        (f"{phone} {date}", [phone, date]),
        (f"{phone} {card} {date}", [phone, card, date]),
    ):
        new, found = P.replace_personal_data(text, b"made up for the test")
        assert [text[x["start"] : x["end"]] for x in found] == values and not any(value in new for value in values)


def test_piece_tokens_equal_the_library(spark, docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "a", "the", "ing", "é", "한글", "▁", "0", "\x00", "<0x41>", "😀", " " * 17, ",,", "aaaa"]
    texts = [("".join(draw.choices(parts, k=draw.randint(0, 14))),) for _ in range(3000)]
    for r in with_piece_tokens(spark.createDataFrame(texts, "text string").unionByName(docs.select("text")), path).collect():
        assert r.token_ids == library.encode(r.text or "", add_eos=True)
        assert r.decoded == library.decode(r.token_ids)
    assert with_piece_tokens(none, path).count() == 0


def test_shards(spark, none):
    texts = [(i, "same" if i % 3 == 0 else words(i, i % 50), "x") for i in range(6000)] + [(7000, None, "x")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, shard string")
    got = into_shards(docs, 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(texts) and len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    assert all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    assert hashlib.sha256("".join(got.sort_values("doc_id").text.fillna("")).encode()).digest() == hashlib.sha256("".join(t or "" for _, t, _ in texts).encode()).digest()
    assert into_shards(none).count() == 0


def test_copies_of_one_text_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(histogram_shards, "CELL_ROWS", 20)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).alias("text"))
    cells = histogram_shards._cells(docs.select(histogram_shards.sort_key("doc_id", "text").alias("_key")))
    largest = cells(docs.withColumn("_key", histogram_shards.sort_key("doc_id", "text"))).groupBy("_cell").count().agg(F.max("count"))
    assert largest.first()[0] <= 80
    got = into_shards(docs, 4).toPandas()
    assert len(got) == 3000 and all(sorted(part.slot) == list(range(len(part))) for _, part in got.groupby("shard"))
    assert got[got.text.isna()].sort_values(["shard", "slot"]).groupby("shard").slot.apply(lambda x: x.max() - x.min() + 1 == len(x)).all()
