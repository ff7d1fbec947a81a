"""The corpus pipeline over a small folder of made-up documents."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_pipeline_keeps_each_stage_s_work(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]

    def page(n=60):
        return " ".join(rng.choices(vocabulary, k=n))

    footer = "Share this page with friends"
    pages = [page() for _ in range(40)]
    rows = [(k, f"{text}\n{footer}", "en", "web" if k % 4 else "books", 0) for k, text in enumerate(pages)]
    twin = page()
    rows += [
        (100, pages[3].replace(pages[3].split()[-1], "other"), "en", "web", 0),  # near copy
        (101, "12 % 34", "en", "web", 0),  # no language
        (102, None, None, None, None),
        (0, twin, "en", "web", 0),  # another text under an id that is taken
        (103, twin, "en", "web", 0),  # its copy
    ]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("mix_place").collect()
    assert sorted(r.doc_id for r in found) == [0, *range(40)]
    assert len({r.mix_place for r in found}) == 41
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {coder.decode(r.token_ids) for r in found}
    assert texts == {f"{pages[0]}\n{footer}", twin, *pages[1:]}
