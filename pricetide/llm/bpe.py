"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct pieces of text of a partition's batches are merged all at once: an index maps each
symbol pair to every position where it occurs, the active ranks are applied in ascending order,
and each merge updates the lists of the pairs it makes. Texts are then put together from the
pieces' ids, so a word is merged once however often it occurs.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split text before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: The same for pieces joined by the zero character, which is a word of its own. It runs twice as
#: fast, but takes only texts whose numbers are all decimal digits.
JOINED_WORDS = re.compile(
    r" ?[^\W\d_]+|\0| ?\d+|'(?:[stmd]|re|ve|ll)| ?(?:[^\s\w\0]|_)+|\s+(?![^\s\0])|\s+"
)
SIMPLE = re.compile("[\0-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u02af]*")

#: Texts that can't be cut at each space (or with the zero character as the mark).
SPACE_RUN = re.compile(r" \s|\0")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class Vocabulary:
    """Token bytes, merge ranks and special tokens of a tokenizer file."""

    def __init__(self, content: str):
        file = json.loads(content)
        model, letters = file["model"], byte_letters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ids = model["vocab"]
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, k in ids.items():
            self.tokens[k] = bytes(letters[c] for c in token)
        for token, k in self.special.items():
            self.tokens[k] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.of_byte[byte] = ids[letter]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = len(self.tokens)
        key = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(key)
        self.key = key[self.order]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for pairs that never merge."""
        if not len(self.key):
            return np.full(len(left), -1)
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.order[at], -1)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, end to end, and how many each word has."""
        data = np.frombuffer(b"\xff".join(map(str.encode, [*words, ""])), np.uint8)
        text = data != 255
        sizes = np.diff(np.flatnonzero(~text), prepend=-1) - 1
        symbol = self.of_byte[data[text]]
        total = len(symbol)
        ends = np.cumsum(sizes)
        after = np.arange(1, total + 2, dtype=np.int32)
        after[ends[sizes > 0] - 1] = total
        before = np.arange(-1, total, dtype=np.int32)
        before[(ends - sizes)[sizes > 0]] = -1
        symbol = np.append(symbol, -1)
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(places: np.ndarray) -> None:
            """Enter the pairs that begin at these places into the index."""
            places = places[after[places] < total]
            rank = self.ranks(symbol[places], symbol[after[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank)) + 1
            firsts = rank[np.append(0, cuts)].tolist() if len(rank) else []
            for one, found in zip(firsts, np.split(places, cuts), strict=False):
                if one not in index:
                    index[one] = []
                    heapq.heappush(active, one)
                index[one].append(found)

        add(np.arange(total, dtype=np.int32))
        left_of, right_of = np.divmod(self.key, self.width)
        place_of = np.argsort(self.order)
        while active:
            rank = heapq.heappop(active)
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            left, right = left_of[place_of[rank]], right_of[place_of[rank]]
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right and len(at) > 1:  # of overlapping pairs, every other one from the left
                fresh = np.append(True, after[at[:-1]] != at[1:])
                start = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            symbol[at], symbol[gone] = self.merged[rank], -1
            after[at] = after[gone]
            inner = after[at] < total
            before[after[at][inner]] = at[inner]
            add(np.concatenate([at, before[at][before[at] >= 0]]))
        alive = symbol[:total] >= 0
        counts = np.diff(np.append(0, np.cumsum(alive)[ends - 1] if total else ends))
        return symbol[:total][alive], counts


class Numbers(dict):
    """Numbers keys in the order in which they are first looked up; ``new`` lists the latest."""

    def __init__(self):
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self.new.append(key)
        self[key] = number = len(self)
        return number


class Encoder:
    """Encodes texts; remembers up to ``keep`` pieces between batches."""

    def __init__(self, vocabulary: Vocabulary, keep: int = 200_000):
        self.vocabulary, self.keep = vocabulary, keep
        names = sorted(map(regex.escape, vocabulary.special), key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(names)})") if names else None
        self.forget()

    def forget(self) -> None:
        self.known = Numbers()
        self.ids = np.empty(0, np.int32)
        self.start = self.size = np.empty(0, np.int64)

    def pieces(self, text: str) -> list[str]:
        """Substrings that can be encoded apart; joined they give the text.

        Every space opens a piece, unless white space follows one: the split pattern may take such
        a run together.
        """
        if self.special is not None and self.special.search(text):
            parts = self.special.split(text)
            return [
                piece
                for k, part in enumerate(parts)
                for piece in ([part] if k % 2 else WORDS.findall(part))
            ]
        if SPACE_RUN.search(text):
            return WORDS.findall(text)
        return text.replace(" ", "\0 ").split("\0")

    def learn(self) -> None:
        """Merge the pieces that were numbered since the last call."""
        new, self.known.new = self.known.new, []
        special = self.vocabulary.special
        plain = ["" if piece in special else piece for piece in new]
        joined = "\0".join([*plain, ""])
        if joined.count("\0") == len(new) and SIMPLE.fullmatch(joined):
            words = JOINED_WORDS.findall(joined)
            cuts = np.flatnonzero([word == "\0" for word in words])
        else:
            words = [word for piece in plain for word in (*WORDS.findall(piece), "\0")]
            cuts = np.cumsum([len(WORDS.findall(piece)) + 1 for piece in plain], dtype=int) - 1
        ids, counts = self.vocabulary.merge(words)
        ends = np.cumsum(counts)
        start = np.append(0, ends[cuts])[:-1]
        size = ends[cuts] - 1 - start
        named = [k for k, piece in enumerate(new) if piece in special]
        start[named], size[named] = len(ids) + np.arange(len(named)), 1
        ids = np.append(ids, [special[new[k]] for k in named]).astype(np.int32)
        self.start = np.append(self.start, start + len(self.ids)).astype(np.int64)
        self.size = np.append(self.size, size).astype(np.int64)
        self.ids = np.append(self.ids, ids)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self.known) > self.keep:
            self.forget()
        number = self.known.__getitem__
        places = [np.fromiter(map(number, self.pieces(text)), np.int32) for text in texts]
        self.learn()
        found = []
        for at in places:
            size = self.size[at]
            shift = self.start[at] - np.cumsum(size) + size
            found.append(self.ids[np.repeat(shift, size) + np.arange(size.sum())])
        return found


def runs(texts: list[str | None], most: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive texts of about ``most`` characters together; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def read_vocabulary(path: str) -> str:
    """A tokenizer file's content; it lies beside the driver and travels inside the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(
    docs: DataFrame, vocabulary: str, text_col: str = "text", ids_col: str = "token_ids"
) -> DataFrame:
    """Add each text's token ids (array of int) under the tokenizer file's content.

    Whole texts are encoded; special tokens written out in a text become their ids, none are
    added. Null and empty texts have no ids. A column named ``ids_col`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(Vocabulary(vocabulary))
        for batch in batches:
            for run in runs(batch.to_pylist()):
                found = encoder.encode(run)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)))

    return docs.withColumn(ids_col, token_ids(F.col(text_col)))


def decode(
    docs: DataFrame, vocabulary: str, ids_col: str = "token_ids", text_col: str = "decoded"
) -> DataFrame:
    """Add the text that token ids stand for, special tokens written out.

    Bytes that are no UTF-8 become the replacement character; null ids give null, no ids an
    empty text. A column named ``text_col`` is replaced.
    """

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = Vocabulary(vocabulary).tokens.__getitem__
        for batch in batches:
            yield pa.array(
                (
                    b"".join(map(token, ids.values.to_numpy().tolist())).decode("utf-8", "replace")
                    if ids.is_valid
                    else None
                    for ids in batch
                ),
                pa.string(),
            )

    return docs.withColumn(text_col, text_of(F.col(ids_col)))
