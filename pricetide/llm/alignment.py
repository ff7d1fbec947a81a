"""Aligning the tokens that two tokenizers cut from the same text.

Both cut the same bytes, so the byte offsets where their tokens end are two sorted lists. The shorter
list drives the search: each of its ends gallops into the longer one with steps that double, and a
binary search finishes inside the last step. Ends that both lists have cut the tokens into groups,
and the differences of the places found say which tokens of one side overlap a token of the other.

Which ids stand for the same text is learned from the corpus: the more documents link two ids, the
firmer the pair.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm import bpe

#: Runs of white space this long are left to the slower encoder, as the fast one's
#: pattern search may run out of stack in them.
LONG_RUN = re.compile(r"\s{2000}")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
LINKS = "array<struct<a:int,b:int,times:int>>"


class ByteLevelTokens:
    """A byte-level BPE tokenizer file; special tokens inside texts are ordinary text."""

    def __init__(self, content: str):
        vocabulary = bpe.Vocabulary(content)
        self.slow = bpe.Encoder(vocabulary)
        self.slow.special = None
        self.tokens = vocabulary.tokens
        self.ids = np.append(vocabulary.of_byte, vocabulary.merged).astype(np.int32)
        ranks = {self.tokens[k]: rank for rank, k in enumerate(self.ids.tolist())}
        self.fast = tiktoken.Encoding("aligned", pat_str=bpe.WORDS.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text after a space, as the other side begins with one too."""
        return [
            self.slow.encode([f" {text}"])[0] if LONG_RUN.search(text) else self.ids[self.fast.encode_ordinary(f" {text}")]
            for text in texts
        ]


class PieceTokens:
    """A SentencePiece model that begins each text with a space."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [
            bytes.fromhex(found[1]) if (found := BYTE_PIECE.fullmatch(piece)) else piece.replace("▁", " ").encode()
            for piece in pieces
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


def gallop(keys: np.ndarray, ends: np.ndarray, stride: int = 8) -> np.ndarray:
    """For each key, the place of the first end that isn't smaller; both are sorted.

    Every ``stride``-th key is searched first, and the keys after it start from its place.
    """
    if stride < len(keys):
        low = np.repeat(gallop(keys[::stride], ends, stride * stride), stride)[: len(keys)]
    else:
        low = np.zeros(len(keys), np.int64)
    last = len(ends) - 1
    high = low.copy()
    open_keys, step = np.flatnonzero(ends[low] < keys), 1
    while len(open_keys):  # exponential search
        low[open_keys] = high[open_keys] + 1
        high[open_keys] = np.minimum(high[open_keys] + step, last)
        open_keys = open_keys[ends[high[open_keys]] < keys[open_keys]]
        step *= 2
    open_keys = np.flatnonzero(low < high)
    while len(open_keys):  # binary search inside the last step
        middle = (low[open_keys] + high[open_keys]) // 2
        smaller = ends[middle] < keys[open_keys]
        low[open_keys[smaller]] = middle[smaller] + 1
        high[open_keys[~smaller]] = middle[~smaller]
        open_keys = open_keys[low[open_keys] < high[open_keys]]
    return low


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where groups end, in tokens of a and of b, and all pairs (a token, b token) that overlap."""
    if len(a_ends) > len(b_ends):
        b_cuts, a_cuts, b_tokens, a_tokens = overlaps(b_ends, a_ends)
        return a_cuts, b_cuts, a_tokens, b_tokens
    place = gallop(a_ends, b_ends)
    common = b_ends[place] == a_ends if len(place) else np.zeros(0, bool)
    first = np.append(0, place + common)[:-1]
    count = place - first + 1
    a_tokens = np.repeat(np.arange(len(a_ends)), count)
    b_tokens = np.arange(len(a_tokens)) + np.repeat(first - np.cumsum(count) + count, count)
    return np.flatnonzero(common) + 1, place[common] + 1, a_tokens, b_tokens


def sizes_of(tokens: list[bytes]) -> np.ndarray:
    return np.array([len(token) for token in tokens], np.int64)


class Aligner:
    """Aligns runs of texts; all texts of a run are aligned in one pass."""

    def __init__(self, first: str, second: bytes):
        self.sides = ByteLevelTokens(first), PieceTokens(second)
        self.sizes = [sizes_of(side.tokens) for side in self.sides]
        most = max(map(len, self.sizes))
        #: Decimal digits of every id, padded with zero bytes, with room for a separator.
        self.digits = np.array([str(k) for k in range(most)], f"S{len(str(most)) + 1}")
        self.digits = self.digits.view(np.uint8).reshape(most, -1)

    def tokens(self, texts: list[str]) -> list[list[np.ndarray]]:
        """Both sides' ids; none for a text whose pieces don't give it back byte by byte.

        Byte-level tokens always do.
        """
        a_lists, b_lists = (side.encode(texts) for side in self.sides)
        token = self.sides[1].tokens.__getitem__
        for k, text in enumerate(texts):
            if not text or b"".join(map(token, b_lists[k].tolist())) != b" " + text.encode():
                a_lists[k] = b_lists[k] = np.empty(0, np.int32)
        return [a_lists, b_lists]

    def align(self, texts: list[str]) -> pa.StructArray:
        a_lists, b_lists = self.tokens(texts)
        n_a, n_b = (np.array([*map(len, ids)], np.int64) for ids in (a_lists, b_lists))
        a, b = np.concatenate(a_lists), np.concatenate(b_lists)
        a_ends, b_ends = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (a, b), strict=True))
        a_cuts, b_cuts, a_tokens, b_tokens = overlaps(a_ends, b_ends)
        text_of = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(text_of[a_cuts - 1], minlength=len(texts))
        links, times = np.unique(text_of[a_tokens] << 40 | a[a_tokens].astype(np.int64) << 20 | b[b_tokens], return_counts=True)
        n_links = np.bincount(links >> 40, minlength=len(texts))
        pairs = [links >> 20 & 0xFFFFF, links & 0xFFFFF, times]
        return pa.StructArray.from_arrays(
            [
                *(pa.array(n.astype(np.int32)) for n in (n_a, n_b, n_groups)),
                self.written(a, b, a_cuts, b_cuts, n_a + n_b),
                pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(n_links)).astype(np.int32)),
                    pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in pairs], ["a", "b", "times"]),
                ),
            ],
            ["n_a", "n_b", "n_groups", "groups", "links"],
        )

    def written(self, a, b, a_cuts, b_cuts, n_tokens) -> pa.Array:
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
        a_place = np.arange(len(a)) + np.repeat(np.append(0, b_cuts)[:-1], np.diff(a_cuts, prepend=0))
        b_place = np.arange(len(b)) + np.repeat(a_cuts, np.diff(b_cuts, prepend=0))
        letters = np.empty((len(a) + len(b), self.digits.shape[1]), np.uint8)
        letters[a_place], letters[b_place] = self.digits[a], self.digits[b]
        letters[:, -1] = ord(",")
        letters[a_place[a_cuts - 1], -1] = ord("|")
        letters[b_place[b_cuts - 1], -1] = ord(";")
        ends = np.cumsum(n_tokens)
        letters[ends[n_tokens > 0] - 1, -1] = 0
        sizes = np.append(0, np.cumsum((letters != 0).sum(1)))
        offsets = sizes[np.append(0, ends)].astype(np.int32)
        letters = letters.ravel()
        text = letters[letters != 0]
        return pa.StringArray.from_buffers(len(n_tokens), pa.py_buffer(offsets), pa.py_buffer(text))


def align(docs: DataFrame, first: str, second: bytes, text_col: str = "text") -> DataFrame:
    """Add how the tokens of two tokenizers lie on each text.

    ``first`` is the content of a byte-level BPE file, ``second`` that of a SentencePiece model. New
    columns: ``n_a`` and ``n_b`` tokens, ``n_groups``, ``groups`` (both sides' ids group by group, as
    ``a1,a2|b1;a3|b2,b3``) and ``links`` (every pair of ids whose tokens overlap, and how often).
    Both sides read a space before the text. Null and empty texts, and texts that a tokenizer changes,
    have no tokens. Whole texts are aligned. Columns with the new names are replaced.
    """
    kind = f"struct<n_a:int,n_b:int,n_groups:int,groups:string,links:{LINKS}>"

    @F.arrow_udf(kind)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = Aligner(first, second)
        for batch in batches:
            for run in bpe.runs(batch.to_pylist(), 1_000_000):
                yield aligner.align(run)

    new = ["n_a", "n_b", "n_groups", "groups", "links"]
    old = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    found = docs.select(F.struct(*old).alias("row"), aligned(F.col(text_col)).alias("found"))
    return found.select("row.*", "found.*")


def weigh_links(aligned: DataFrame, block_rows: int = 1000) -> DataFrame:
    """Replace ``links`` by ``n_links``, ``n_best`` and ``count_sum``, from the whole table's links.

    A pair's count is the number of rows that link it. ``n_links`` counts a row's overlaps,
    ``count_sum`` adds up their counts, and ``n_best`` counts those whose pair has the highest count
    of its first id, ties included. The table is read more than once, so store it first.

    Rows are taken in blocks: only a block's distinct pairs are counted and looked up, and each
    block is then scored against its own short list. No list of all pairs is needed anywhere.
    """
    new = ["n_links", "n_best", "count_sum"]
    number = "block"
    while number in aligned.columns:
        number += "_"
    rows = aligned.drop(*new).withColumn(number, F.expr(f"monotonically_increasing_id() div {block_rows}"))
    pairs = rows.select(F.col(number).alias("block"), F.inline("links")).groupBy("block", "a", "b").agg(F.count("*").alias("rows"))
    counts = pairs.groupBy("a", "b").agg(F.sum("rows").alias("count"))
    best = counts.groupBy("a").agg(F.max("count").alias("best"))
    known = counts.join(best, "a").select("a", "b", "count", (F.col("count") == F.col("best")).alias("is_best"))
    listed = pairs.join(known, ["a", "b"]).select(F.col("block").alias("listed"), "a", "b", "count", "is_best")
    kept = [field for field in rows.schema if field.name not in ("links", number)]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)

    def weigh(block: pa.Table, pairs: pa.Table) -> pa.Table:
        def column(table: pa.Table | pa.StructArray, name: str) -> np.ndarray:
            found = table.column(name) if isinstance(table, pa.Table) else table.field(name)
            return found.to_numpy(zero_copy_only=False) if isinstance(found, pa.Array) else found.to_numpy()

        key = column(pairs, "a").astype(np.int64) << 32 | column(pairs, "b")
        order = np.argsort(key)
        links = block.column("links").combine_chunks()
        sizes = links.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        each = links.flatten()
        times = column(each, "times").astype(np.int64)
        wanted = column(each, "a").astype(np.int64) << 32 | column(each, "b")
        at = order[np.searchsorted(key[order], wanted)] if len(order) else np.empty(0, int)
        sums = [times, times * column(pairs, "is_best")[at], times * column(pairs, "count")[at]]
        ends = np.cumsum(sizes)
        out = block.select([f.name for f in kept])
        for name, values in zip(new, sums, strict=True):
            total = np.append(0, np.cumsum(values))
            out = out.append_column(name, pa.array((total[ends] - total[ends - sizes]).astype(np.int64)))
        return out

    return (
        rows.groupBy(number)
        .cogroup(listed.groupBy("listed"))
        .applyInArrow(weigh, f"{schema}, {', '.join(f'{c} bigint' for c in new)}")
    )
