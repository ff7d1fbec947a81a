"""Token alignment against all pairs of tokens, on texts that tokenizers treat differently."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetide.llm import alignment, bpe


@pytest.fixture(scope="module")
def contents():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json")), file.read()


@pytest.fixture(scope="module")
def sides(contents):
    """Both libraries' own tokenizers, and the bytes of their tokens."""
    first = Tokenizer.from_str(contents[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=contents[1])
    return first, second, [alignment.ByteLevelTokens(contents[0]).tokens, alignment.PieceTokens(contents[1]).tokens]


def expected(text: str | None, sides) -> tuple[str, Counter]:
    """The groups and links of a text from every pair of its tokens' byte ranges."""
    first, second, bytes_of = sides
    a = first.encode(f" {text}", add_special_tokens=False).ids
    b = second.encode(text or "")
    if not text or b"".join(bytes_of[1][k] for k in b) != f" {text}".encode():
        return "", Counter()
    ends = [np.cumsum([len(tokens[k]) for k in ids]).tolist() for tokens, ids in zip(bytes_of, (a, b), strict=True)]
    cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
    groups = [
        "|".join(",".join(str(k) for k, end in zip(ids, side, strict=True) if low < end <= high)
                 for ids, side in zip((a, b), ends, strict=True))
        for low, high in zip(cuts, cuts[1:], strict=False)
    ]
    ranges = [list(zip(ids, [0, *side], side, strict=False)) for ids, side in zip((a, b), ends, strict=True)]
    return ";".join(groups), Counter((x, y) for (x, s, e), (y, t, f) in product(*ranges) if s < f and t < e)


def test_alignment_equals_all_pairs(spark, contents, sides):
    rng = random.Random(1)
    # Made-up scraps of text that split tokens, look like special tokens or get rewritten.
    parts = ["a", "the", " ", "  ", "\n", "'s", "é", "²", "你好", "\0", "<|endoftext|>", "!", "aaaa", "<s>", "▁", "Straße"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(60)]
    texts += ["the same words", "the same words", None, "", " " * 5000, "word" * 3000]
    docs = spark.createDataFrame([(k, t, "x", k) for k, t in enumerate(texts)], "doc_id int, text string, links string, block int")
    aligned = alignment.align(docs, *contents).checkpoint()
    found = alignment.weigh_links(aligned, block_rows=7).orderBy("doc_id").collect()
    truth = [expected(text, sides) for text in texts[:-2]]
    rows = Counter(pair for _, links in truth for pair in links)
    for row in found[-2:]:
        assert row.groups.count(";") == row.n_groups - 1 > 0
        rows.update((x["a"], x["b"]) for x in aligned.where(F.col("doc_id") == row.doc_id).first().links)
    best = {a: max(n for (b, _), n in rows.items() if b == a) for a, _ in rows}
    for row, (groups, links) in zip(found, truth, strict=False):
        assert row.groups == groups and row.block == row.doc_id
        assert row.n_links == links.total() == max(0, row.n_a + row.n_b - row.n_groups)
        assert row.count_sum == sum(n * rows[pair] for pair, n in links.items())
        assert row.n_best == sum(n for pair, n in links.items() if rows[pair] == best[pair[0]])


def test_alignment_of_an_empty_table(spark, contents):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert alignment.weigh_links(alignment.align(docs, *contents)).count() == 0


def test_galloping_finds_what_binary_search_finds():
    rng = np.random.default_rng(3)
    for size in (1, 2, 9, 70, 900):
        ends = np.unique(rng.integers(1, 4 * size, size))
        keys = np.unique(rng.integers(1, ends[-1] + 1, size))
        assert (alignment.gallop(keys, ends) == np.searchsorted(ends, keys)).all()
