"""The trie of conversation prefixes: what conversations share from their first turn on.

A node is a distinct sequence of first turns, and every conversation that starts with it is a member.
It is named by its smallest member and its depth. That member's own turns lead to the node, so a
conversation carries its path of nodes along, and no parent has to be looked up turn by turn.

Totals over subtrees are rolled up in bands of fixed height. Inside a band, nodes are added to their
ancestors in that band only. The topmost nodes of all bands form a much lower trie, which is rolled
up in the same way; its finished totals then go to the ancestors in the band above. So a node is
never spread over more rows than a band is high, and the rounds grow with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What is added up over subtrees.
TOTALS = ["saved_tokens", "n_leaves"]
WORDS = r"[^\x20\x09-\x0D]+"


def conversation_turns(
    conversations: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str, block_turns: int
) -> DataFrame:
    """``(conv, depth, one, two, words)``: each turn's place, the hashes of all turns up to it, its words.

    Turns are numbered in blocks of ``block_turns``, and blocks are chained by their sizes and hashes,
    so a conversation of any length is spread over many tasks.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = conversations.select(
        F.col(conv_col).cast("bigint").alias("conv"),
        F.col(turn_col).alias("turn"),
        F.coalesce(F.expr(f"`{turn_col}` div {block_turns}"), F.lit(-(1 << 62))).alias("block"),
        role.alias("role"),
        F.xxhash64(role, text).alias("h"),
        F.xxhash64(text, F.lit(1), role).alias("g"),
        F.regexp_count(text, F.lit(WORDS)).alias("words"),
    )
    earlier = Window.partitionBy("conv").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv", "block").agg(F.count("*").alias("size"))
    sizes = sizes.select("conv", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv", "block").orderBy("turn", "role", "h", "g")
    placed = (
        turns.join(sizes, ["conv", "block"])
        .withColumn("depth", F.row_number().over(within) + F.col("before"))
        .select("conv", "block", "depth", "words", F.xxhash64("depth", "h", "g").alias("h"), F.xxhash64("g", "depth", "h").alias("g"))
    )
    hashes = placed.groupBy("conv", "block").agg(F.bit_xor("h").alias("h"), F.bit_xor("g").alias("g"))
    hashes = hashes.select(
        "conv", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "hg"]
    )
    so_far = Window.partitionBy("conv", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.join(hashes, ["conv", "block"]).select(
        "conv",
        "depth",
        F.bit_xor("h").over(so_far).bitwiseXOR(F.col("h_before")).alias("one"),
        F.bit_xor("g").over(so_far).bitwiseXOR(F.col("g_before")).alias("two"),
        "words",
    )


def roll_up(paths: DataFrame, deepest: int, band: int) -> DataFrame:
    """``(node, level)`` with each node's totals over its subtree.

    ``paths`` has a row for every node that a conversation passes, with the node's own values where
    the conversation is the one that names it, else zeros. Nodes whose totals are zero may be absent.
    """
    banded = paths.withColumn("band", F.expr(f"level div {band}"))
    totals = [F.sum(c).alias(c) for c in TOTALS]
    # A conversation's nodes reach each ancestor in their band as one row.
    upwards = Window.partitionBy("conv", "band").orderBy(F.desc("level"))
    spread = banded.select("node", "level", *[F.sum(c).over(upwards).alias(c) for c in TOTALS])
    inside = spread.where(" or ".join(f"{c} != 0" for c in TOTALS)).groupBy("node", "level").agg(*totals)
    if deepest < band:
        return inside
    inside = inside.checkpoint()
    tops = banded.where(f"level % {band} = 0").select("conv", F.col("band").alias("level"), "node")
    values = inside.where(f"level % {band} = 0").select(
        F.col("node").alias("conv"), F.expr(f"level div {band}").alias("level"), *TOTALS
    )
    finished = roll_up(tops.join(values, ["conv", "level"], "left").na.fill(0, TOTALS), deepest // band, band)
    below = finished.where("level > 0").select(F.col("node").alias("conv"), (F.col("level") - 1).alias("band"), *TOTALS)
    across = banded.select("conv", "band", "node", "level").join(below, ["conv", "band"]).select("node", "level", *TOTALS)
    return inside.unionAll(across).groupBy("node", "level").agg(*totals)


def prefix_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    band: int = 32,
    block_turns: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    Nodes: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for the root, the
    textless node of depth 0), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, itself included) and ``saved_tokens`` (words that needn't be read again when each node
    is read once instead of once per member, over the subtree). Ends: ``conv_id`` and ``depth`` of
    the node, and ``member``.

    Turns are ordered by ``turn_col``, null first; equal turns by role, then by a hash of their text.
    Repeated rows are turns of their own, and null roles and texts count as empty. ``members`` names
    conversations in its column ``conv_col`` that may have no turns. Rows without a conversation are
    left out; an empty table has no nodes. Other columns are ignored.
    """
    known = conversations.where(F.col(conv_col).isNotNull())
    turns = conversation_turns(known, conv_col, turn_col, role_col, text_col, block_turns)
    starts = known.select(F.col(conv_col).cast("bigint").alias("conv"))
    if members is not None:
        starts = starts.unionAll(members.select(F.col(conv_col).cast("bigint")).where(F.col(conv_col).isNotNull()))
    zero = F.lit(0).cast("bigint")
    roots = starts.distinct().select("conv", zero, zero, zero, F.lit(0))
    turns = roots.unionAll(turns).toDF("conv", "level", "one", "two", "words").checkpoint()
    found = turns.groupBy("level", "one", "two").agg(F.min("conv").alias("node"), F.count("*").alias("n_convs"))
    passed = turns.join(found, ["level", "one", "two"]).select("conv", "level", "node", "n_convs", "words").checkpoint()
    above = passed.select("conv", (F.col("level") + 1).alias("level"), F.col("node").alias("parent"))
    nodes = passed.where("conv = node").join(above, ["conv", "level"], "left")
    children = (
        nodes.where("level > 0")
        .groupBy(F.col("parent").alias("conv"), (F.col("level") - 1).alias("level"))
        .agg(F.count("*").alias("n_children"))
    )
    nodes = nodes.join(children, ["conv", "level"], "left").na.fill(0, ["n_children"]).checkpoint()
    values = nodes.select(
        "conv", "level", ((F.col("n_convs") - 1) * F.col("words")).alias(TOTALS[0]), F.expr("bigint(n_children = 0)").alias(TOTALS[1])
    )
    paths = passed.select("conv", "level", "node").join(values, ["conv", "level"], "left").na.fill(0, TOTALS)
    deepest = nodes.agg(F.max("level")).first()[0] or 0
    totals = roll_up(paths, deepest, band).withColumnRenamed("node", "conv")
    trie = nodes.join(totals, ["conv", "level"], "left").select(
        F.col("conv").alias("conv_id"),
        F.col("level").alias("depth"),
        F.col("parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        *[F.coalesce(c, zero).alias(c) for c in reversed(TOTALS)],
    )
    last = passed.groupBy("conv").agg(F.max(F.struct("level", "node")).alias("end"))
    return trie, last.select(F.col("end.node").alias("conv_id"), F.col("end.level").alias("depth"), F.col("conv").alias("member"))


def digest_members(ends: DataFrame, listed: int = 4096) -> DataFrame:
    """``(conv_id, depth, ends_sha256)``: SHA-256 of each node's ``member`` ids, ascending, joined by commas.

    Ids are first joined in ranges of ``listed``; a node's ranges then stream through one digest, so
    no task holds the whole list of a node at which very many conversations end.
    """
    ranges = ends.groupBy("conv_id", "depth", F.expr(f"member div {listed}").alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("member")).cast("array<string>"), ",").alias("ids")
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        names = ["conv_id", "depth", "ends_sha256"]
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if (conv, depth) == key:
                    digest.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = (conv, depth), hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, digest.hexdigest())], names)

    ordered = ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "part")
    return ordered.mapInArrow(digests, "conv_id bigint, depth bigint, ends_sha256 string")
