"""Language, toxicity, tokens, line templates, licences and source mixing on small tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pricetide.llm import bpe, jobs, language, licenses, mixing, toxicity
from tests.conftest import table_folder

DOCS = "doc_id bigint, text string, lang string, source string"


def test_held_out_languages_are_told_apart(spark):
    folder = table_folder("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = jobs.language_id(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang_pred == r.lang for r in rows) > 0.97 * len(rows)


def test_language_of_odd_rows(spark):
    # Made-up texts, among them some without any letter.
    docs = spark.createDataFrame(
        [(1, None, "en", "a"), (2, "", "en", "a"), (3, "12 %", "en", "a"), (4, "the cat " * 9, "en", "a"),
         (4, "der Hund " * 9, "de", "a"), (None, "le chat " * 9, None, "a")], DOCS
    )
    found = language.identify_language(docs, language.fit_languages(docs)).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3
    assert all(r.lang_pred != "und" and 0 <= r.score <= 1 for r in found[3:])
    nothing = language.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language.identify_language(docs, nothing).collect()} == {"und"}


def test_rows_without_language_teach_nothing(spark):
    # Made-up texts; the French one shares an id with a labelled row but has no language itself.
    rows = [(1, "the cat and the dog " * 9, "en", "a"), (2, "der Hund und die Katze " * 9, "de", "a")]
    labelled = language.fit_languages(spark.createDataFrame(rows, DOCS))
    mixed = language.fit_languages(spark.createDataFrame([*rows, (1, "le chat et le chien " * 99, None, "a")], DOCS))
    assert (labelled.weights == mixed.weights).all()


def test_corpus_without_language_labels_keeps_readable_documents(spark):
    docs = spark.createDataFrame([(1, "the cat", None, "a"), (2, "12 %", None, "a"), (3, None, None, "a")], DOCS)
    assert [r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()] == [1]


def test_held_out_toxicity(spark):
    folder = table_folder("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id")
    clean, toxic = (
        [r.predicted for r in rows.where(F.col("toxic") == label).collect()] for label in (0, 1)
    )
    assert sum(clean) < 0.02 * len(clean) and sum(toxic) > 0.4 * len(toxic)


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "en", "a"), (2, "text", "en", "a")], DOCS)
    none = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [r.predicted for r in toxicity.score_toxicity(docs, none).collect()] == [0, 0]


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    peer = Tokenizer.from_file(path)
    rng = random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "1", "²", "你", "\0", "<|endoftext|>", "!", "aaaa", "\x85"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(500)]
    texts += ["ha" * 5000, None, "", "the end " * 3000]
    docs = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "doc_id int, text string, decoded string")
    content = bpe.read_vocabulary(path)
    for row in bpe.decode(bpe.encode(docs, content), content).collect():
        ids = peer.encode(row.text or "", add_special_tokens=False).ids
        assert list(row.token_ids) == ids
        assert row.decoded == peer.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_license_rules(spark):
    sentences = dict(licenses.SENTENCES)
    mit = f"{sentences['mit-grant']}\n\n{sentences['mit-notice']}"
    texts = ["Intro.\nReleased under the MIT License.\nAll rights reserved.", mit.replace(", ", ",\n"), None, "",
             "A licence plate.", sentences["apache-2-copy"],
             f"A title\nReleased under the MIT License.\n{sentences['mpl-2-form']}"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "licenses int, text string")
    found = licenses.scan_licenses(docs.withColumnRenamed("licenses", "id")).orderBy("id").collect()
    assert [r.licenses for r in found] == [["MIT", "all-rights-reserved"], ["MIT"], [], [], [], [], ["MIT", "MPL-2.0"]]
    assert found[5].unmatched_sentences == ["apache-2-copy"]
    for _, text in licenses.SENTENCES:
        assert any(sign in text.lower() for sign in licenses.SIGNS + ["public license"]), text


def licenses_of(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return [r.licenses for r in licenses.scan_licenses(docs).orderBy("id").collect()]


def test_standard_notices_as_in_source_files(spark):
    # The licences' own notices, with made-up names of programs and owners.
    gpl_3 = """    Tidewatch, a clock
    Copyright (C) 2020  A. Writer

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
    gpl_2 = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */"""
    mit = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    found = licenses_of(spark, [gpl_3, gpl_2, mit, gpl_3.replace("\n", "\r\n")])
    assert found == [["GPL-3.0-or-later"], ["GPL-2.0-or-later"], ["MIT"], ["GPL-3.0-or-later"]]


def test_common_licenses(spark):
    # The licences' own notices, with made-up owners.
    bsd_2 = """Copyright (c) 2020, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    bsd_3 = bsd_2 + """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    lgpl = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version."""
    texts = [bsd_2, bsd_3.format("the copyright holder"), bsd_3.format("Example Inc."), lgpl,
             "This is free and unencumbered software released into the public domain.", "CC0 1.0 Universal"]
    reserved = "all-rights-reserved"
    assert [[x for x in found if x != reserved] for found in licenses_of(spark, texts)] == [
        ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-3-Clause"], ["LGPL-2.1-or-later"], ["Unlicense"], ["CC0-1.0"]
    ]
    used = {name for _, names in licenses.RULES for name in names}
    assert used >= {name for name, _ in licenses.SENTENCES} - {"apache-2-copy", "apache-2-compliance"}


def test_tags_full_texts_and_plain_references(spark):
    # The licences' own words; names of projects are made up.
    gpl = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
"""
    notice = dict(licenses.SENTENCES)["gpl-free"]
    apache = "                                 Apache License\n                           Version 2.0, January 2004\n"
    texts = ["// SPDX-License-Identifier: MIT\nint x;", "/* SPDX-License-Identifier: (GPL-2.0-only OR MIT) */", apache, gpl,
             f"{gpl}\nHow to apply these terms\n\n    {notice}\n", "This file is licensed under the MIT license.",
             "This project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details.",
             "The license and the permit are with the office or the clerk."]
    assert licenses_of(spark, texts) == [
        ["MIT"], ["GPL-2.0-only", "MIT"], ["Apache-2.0"], ["GPL-3.0"], ["GPL-3.0"], ["MIT"], ["MIT"], []
    ]


def test_licenses_on_a_line_and_over_lines(spark):
    text = "A title\nReleased under the MIT License.\nMore words here. This Source Code Form is subject to\nthe terms of the Mozilla Public License, v. 2.0."
    assert licenses_of(spark, [text]) == [["MIT", "MPL-2.0"]]


@pytest.mark.parametrize("weights", [None, {"a": 0.5, "b": 0.3, "c": 0.2}])
def test_mix_stays_within_a_block_of_its_weights(spark, weights):
    sizes = {"a": 500, "b": 300, "c": 200}
    rows = [(k, None, None, s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    mixed = mixing.mix(spark.createDataFrame(rows, DOCS), weights, block_rows=5, part_rows=70)
    found = mixed.orderBy("mix_place").collect()
    assert len(found) == 1000 and len({r.mix_place for r in found}) == 1000
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in found)
    for cut in range(5, 1000, 5):
        for source, size in sizes.items():
            placed = sum(r.source == source for r in found[:cut]) / 5
            assert abs(placed - cut / 5 * size / 1000) < 1


@pytest.mark.parametrize("sizes", [{"a": 900, "b": 60, "c": 40}, {"a": 100, "b": 100, "c": 100}, {"a": 2990, "b": 10}])
def test_corpus_mix_keeps_every_document(spark, sizes):
    rows = [(k, None, None, s) for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, DOCS)
    kept = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(len(rows)))
    assert mixing.mix(docs).where("in_mix").count() == len(rows)


@pytest.mark.parametrize("given", [False, True])
def test_long_mix_of_uneven_weights_stays_within_a_block(spark, given):
    sizes = {"a": 13_333, "b": 26_667, "c": 7, "d": 1_011, "e": 1, **{f"s{k}": 30 + k for k in range(8)}}
    total = sum(sizes.values())
    docs = spark.range(total).select(F.col("id").alias("doc_id"), F.element_at(
        F.lit([s for s, n in sizes.items() for _ in range(n)]), (F.col("id") + 1).cast("int")).alias("source"))
    weights = {s: float(n) for s, n in sizes.items()} if given else None
    mixed = mixing.mix(docs, weights, block_rows=2, part_rows=3_000)
    found = mixed.orderBy("mix_place").select("source", "mix_place", "mix_release", "mix_slot", "mix_deadline", "in_mix").collect()
    # Targets given as fractions are met to 15 digits, which may leave the last slot but one empty.
    assert len({r.mix_place for r in found}) == total and found[-1].mix_place < total + given
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in found)
    assert sum(r.in_mix for r in found) >= total - given
    placed = dict.fromkeys(sizes, 0)
    for row in found:
        placed[row.source] += 1
        if row.mix_place % 7 == 0:
            assert all(abs(placed[s] - (row.mix_place + 1) * n / total) < 2 for s, n in sizes.items())


def test_mix_of_many_sources(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 5_000).alias("source"))
    found = mixing.mix(docs, block_rows=2).select("mix_place").collect()
    assert sorted(r.mix_place for r in found) == list(range(20_000))


def test_mix_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, None, None, "x")], DOCS)
    assert mixing.mix(docs).count() == 3
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mix(docs, {"x": 1.0}).where("in_mix").count() == 1
