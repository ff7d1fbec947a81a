"""SimHash near-duplicates found by multi-index hashing.

A document's fingerprint takes the majority of each bit over the hashes of its word shingles. Two
fingerprints that differ in few bits agree, but for even fewer, in one of their segments. So each
fingerprint is filed under its segments' values, looks up the values in a small Hamming ball
around them, and compares whole fingerprints with what it finds there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components

#: Seed of the shingle hashes.
SEED = 42


def simhash(text: bytes | None, words_each: int) -> int:
    """The signed 64-bit fingerprint of a text; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    ends = starts[words_each:] if len(words) >= words_each else starts[-1:]
    ones, count = np.zeros(64, np.int64), len(ends)
    for at in range(0, count, 50_000):
        some = range(at, min(at + 50_000, count))
        hashes = b"".join([xxhash.xxh64_digest(joined[starts[k] : ends[k] - 1], SEED) for k in some])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_col: str, words_each: int) -> F.Column:
    """The fingerprint of each whole text as a bigint."""

    @F.pandas_udf("bigint")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(text, words_each) for text in texts], dtype="int64")

    return fingerprint(docs[text_col].cast("binary"))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, list[int]]]:
    """For each segment, the mask of its bits and the bit patterns to flip when looking up.

    Fingerprints within ``max_bits`` differ by at most ``radius`` bits in one of the first ``wide``
    segments or by fewer in one of the others; otherwise the differences would add up to more.
    """
    radius, wide = divmod(max_bits, segments)
    edges = [64 * k // segments for k in range(segments + 1)]
    balls = []
    for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False)):
        within = radius if k <= wide else radius - 1
        flips = [
            sum(1 << bit for bit in bits)
            for size in range(1, within + 1)
            for bits in combinations(range(low, high), size)
        ]
        if within >= 0:
            balls.append((signed((1 << high) - (1 << low)), [signed(flip) for flip in flips]))
    return balls


def lookups(prints: DataFrame, balls: list[tuple[int, list[int]]], around: bool = True) -> DataFrame:
    """``(fp, segment, value, home)``: where each fingerprint is filed and, if ``around``, looks.

    Of two values that a flip leads to from each other, only the smaller one looks.
    """

    def entry(segment: int, value: F.Column, home: bool) -> F.Column:
        parts = {"segment": F.lit(segment), "value": value, "home": F.lit(home)}
        return F.struct(*[part.alias(name) for name, part in parts.items()])

    def entries(segment: int, mask: int, flips: list[int]) -> F.Column:
        value = F.col("fp").bitwiseAND(F.lit(mask))
        home = F.array(entry(segment, value, True))
        if not (around and flips):
            return home
        others = F.transform(F.array(*map(F.lit, flips)).cast("array<bigint>"), value.bitwiseXOR)
        larger = F.filter(others, lambda other: other > value)
        return F.concat(home, F.transform(larger, lambda other: entry(segment, other, False)))

    found = [entries(segment, mask, flips) for segment, (mask, flips) in enumerate(balls)]
    return prints.select("fp", F.inline(F.concat(*found)))


def link_fingerprints(prints: DataFrame, max_bits: int, segments: int = 2) -> DataFrame:
    """``(fp, component)`` for distinct fingerprints ``fp`` that have a partner.

    Two fingerprints link when they differ in at most ``max_bits`` bits. Fewer, wider segments
    cost more lookups each, but rarely bring together fingerprints that share a value by chance.

    A large group of near copies has many fingerprints under one value. They are first compared
    with one of those filed there, the hub; that joins nearly all of the group. Then only
    fingerprints of another component than the hub's are compared with the rest, so no link
    between components is missed and the pairs within a component are never listed.
    """
    place = ["segment", "value"]
    balls = segment_balls(max_bits, segments)
    hubs = (
        lookups(prints, balls, around=False)
        .groupBy(place)
        .agg(F.min(F.struct(F.xxhash64("fp").alias("o"), "fp")).alias("hub"))
        .select(*place, F.col("hub.fp").alias("hub"))
    )
    # One hub a place: the many lookups stream past it and need no sorting.
    # Each short row becomes hundreds of lookups, so the rows are first dealt to many tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    looked_up = lookups(prints.repartition(tasks, "fp"), balls).join(hubs.hint("shuffle_hash"), place)
    shared = looked_up.where("fp != hub").checkpoint()

    def near(a: str, b: str) -> F.Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    links = shared.where(near("fp", "hub")).select(F.col("fp").alias("a"), F.col("hub").alias("b"))
    links = links.distinct().checkpoint()
    joined = connected_components(links)
    of = joined.select(F.col("node").alias("fp"), "component")
    of_hub = joined.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    marked = (
        shared.join(of, "fp", "left")
        .join(of_hub, "hub", "left")
        .select(
            *place,
            "fp",
            "home",
            F.coalesce("component", "fp").alias("component"),
            F.coalesce("hub_component", "hub").alias("hub_component"),
        )
    )
    apart = marked.where("component != hub_component").select(
        *place,
        F.col("fp").alias("a"),
        F.col("home").alias("a_home"),
        F.col("component").alias("a_component"),
    )
    found = (
        apart.join(marked.withColumnRenamed("fp", "b"), place)
        .where((F.col("a_home") | F.col("home")) & (F.col("a_component") != F.col("component")))
        .where(near("a", "b"))
        .select("a", "b")
    )
    return connected_components(links.unionAll(found)).withColumnRenamed("node", "fp")


def near_duplicates(
    docs: DataFrame,
    text_col: str = "text",
    id_col: str = "doc_id",
    words_each: int = 4,
    max_bits: int = 4,
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    ``fingerprint`` has 16 hex digits. Words are parted by ASCII white space and compared without
    regard to the case of A-Z; a text of fewer than ``words_each`` words is one shingle. Null texts
    and texts without words have fingerprint zero and link like any other. ``component_id`` is the
    smallest id that links reach, the row's own included; rows without id take part, and a
    component without any id has null. Repeated rows are repeated in the result.
    """
    marked = docs.select(id_col, fingerprints(docs, text_col, words_each).alias("fp")).checkpoint()
    prints = marked.groupBy("fp").agg(F.min(id_col).alias("first_id")).checkpoint()
    linked = link_fingerprints(prints.select("fp"), max_bits)
    classes = prints.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(smallest, "component").select("fp", "component_id")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint")
    return marked.join(found, "fp").select(id_col, digits, "component_id")
