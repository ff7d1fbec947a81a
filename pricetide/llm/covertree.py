"""Embedding near-duplicates by dual traversal of cover trees.

Vectors lie under nodes of nested levels whose radii halve. A pair of nodes whose centres are
farther apart than both radii and the threshold allow is dropped with all that lies below it; a
pair that is surely near enough is linked as a whole; only the others are opened. The result holds
exactly the pairs at the threshold or above.

The top level is a table of blocks: every vector belongs to its nearest pivot and, in a large
cell, to one of several blocks there. Each pair of blocks that the bounds leave is one task.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components
from pricetide.llm.vectors import matrix, sampled, usable

FIRST_RADIUS = 0.5
SLACK = 1e-6  # bounds are loosened by more than rounding can add up to


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    """Between unit vectors of this cosine."""
    return np.sqrt(np.maximum(0, 2 - 2 * cosine))


class Node:
    """Vectors within ``radius`` of a centre; its children cover them with half the reach."""

    def __init__(self, points: np.ndarray, members: np.ndarray, centre: int, reach: float):
        self.points, self.members, self.centre, self.reach = points, members, centre, reach
        self.radius = float(distance(points[members] @ points[centre]).max())
        self.opened: list[Node] | None = None

    def children(self) -> list[Node]:
        if self.opened is None:
            self.opened = cover(self.points, self.members, self.reach / 2)
        return self.opened


def cover(points: np.ndarray, members: np.ndarray, reach: float, step: int = 512) -> list[Node]:
    """Nodes whose centres are more than ``reach`` apart and have every member within it."""
    if not len(members):
        return []
    least = 1 - reach * reach / 2
    centres = np.empty(0, np.int64)
    of = np.empty(len(members), np.int64)
    for at in range(0, len(members), step):
        some = members[at : at + step]
        mine = np.full(len(some), -1)
        if len(centres):
            cosine = points[some] @ points[centres].T
            best = cosine.argmax(axis=1)
            mine = np.where(cosine[np.arange(len(some)), best] >= least, best, -1)
        near = points[some] @ points[some].T >= least
        for k in range(len(some)):
            if mine[k] < 0:
                mine[near[k] & (mine < 0)] = len(centres)
                mine[k] = len(centres)
                centres = np.append(centres, some[k])
        of[at : at + step] = mine
    order = np.argsort(of, kind="stable")
    groups = np.split(members[order], np.flatnonzero(np.diff(of[order])) + 1)
    return [Node(points, group, c, reach) for group, c in zip(groups, centres, strict=True)]


class Links:
    """Collects how many vectors each one links with, and links that span what they connect."""

    def __init__(self, copies: np.ndarray):
        self.copies = copies
        self.count = np.zeros(len(copies), np.int64)
        self.ends: list[np.ndarray] = []

    def add(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray, same: bool) -> None:
        """Enter the links between members ``a`` and ``b``; ``same`` if both are one set."""
        if same:
            linked = linked & ~np.eye(len(a), dtype=bool)
        self.count[a] += linked @ self.copies[b]
        if not same:
            self.count[b] += self.copies[a] @ linked
        left = linked.any(axis=1)
        while left.any():
            first = int(left.argmax())
            across = linked[first]
            while True:
                rows = linked[:, across].any(axis=1)
                wider = linked[rows].any(axis=0)
                if (wider == across).all():
                    break
                across = wider
            reached = np.concatenate([a[rows], b[across]])
            self.ends.append(np.column_stack([np.full(len(reached), a[first]), reached]))
            left &= ~rows

    def add_all(self, a: np.ndarray, b: np.ndarray, same: bool) -> None:
        self.count[a] += self.copies[b].sum() - (self.copies[a] if same else 0)
        if not same:
            self.count[b] += self.copies[a].sum()
        reached = np.concatenate([a, b])
        self.ends.append(np.column_stack([np.full(len(reached), a[0]), reached]))


def traverse(a: Node, b: Node, least: float, links: Links) -> None:
    """Link what lies below two nodes."""
    points, limit, same = a.points, float(distance(np.float64(least))), a is b
    apart = 0.0 if same else float(distance(points[a.centre] @ points[b.centre]))
    if apart > limit + a.radius + b.radius + SLACK:
        return
    if apart + a.radius + b.radius < limit - SLACK:
        links.add_all(a.members, b.members, same)
    elif len(a.members) * len(b.members) <= 250_000 or max(a.radius, b.radius) < SLACK:
        linked = points[a.members] @ points[b.members].T >= least
        links.add(a.members, b.members, linked, same)
    elif same:
        for one, other in combinations_with_replacement(a.children(), 2):
            traverse(one, other, least, links)
    elif a.radius >= b.radius:
        for one in a.children():
            traverse(one, b, least, links)
    else:
        for one in b.children():
            traverse(a, one, least, links)


def link_blocks(points: np.ndarray, copies: np.ndarray, second: np.ndarray, least: float) -> Links:
    """Links between the vectors of two blocks, or within one block if ``second`` marks none."""
    links, limit = Links(copies), float(distance(np.float64(least)))
    tops = [cover(points, np.flatnonzero(side), FIRST_RADIUS) for side in (~second, second)]
    a, b = tops if second.any() else (tops[0], tops[0])
    if not a or not b:
        return links
    low = [points[[node.centre for node in side]] for side in (a, b)]
    reach = [np.array([node.radius for node in side]) for side in (a, b)]
    for at in range(0, len(a), 512):
        apart = distance(low[0][at : at + 512] @ low[1].T)
        near = apart <= limit + reach[0][at : at + 512, None] + reach[1] + SLACK
        for i, j in zip(*np.nonzero(near), strict=True):
            if a is not b or at + i <= j:
                traverse(a[at + i], b[j], least, links)
    return links


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.9,
    pivots: int = 8,
    block_rows: int = 8192,
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row of ``vectors``.

    ``n_links`` counts the other rows of cosine ``least`` or more, equal vectors included;
    ``component_id`` is the smallest id that links reach; ``kept`` marks the row that has it.
    Vectors that are null, zero, or hold null or non-finite components link with nothing. All
    vectors have one length. Equal vectors are compared once, whatever their number. An id on
    several rows counts as several vectors with one class.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector"), F.col("vector")))
    classes = (
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
        .withColumn("class", F.xxhash64("vector"))
        .checkpoint()
    )
    centres = sampled(classes, "class", "vector", pivots)
    centres = unit(centres) if len(centres) else centres

    @F.pandas_udf("cell int, apart double")
    def nearest(found: pd.Series) -> pd.DataFrame:
        cosine = unit(matrix(found)) @ centres.T
        best = cosine.argmax(axis=1)
        return pd.DataFrame({"cell": best, "apart": distance(cosine.max(axis=1))})

    placed = classes.withColumn("place", nearest("vector")).select("*", "place.*").drop("place")
    placed = placed.checkpoint()
    cells = placed.groupBy("cell").agg(F.max("apart"), F.count("*")).collect()
    radius = {cell: reach for cell, reach, _ in cells}
    blocks = {cell: -(-count // block_rows) for cell, _, count in cells}
    limit = float(distance(np.float64(least))) + SLACK
    meets = {
        i: [
            (j, k)
            for j in sorted(radius)
            if distance(centres[i] @ centres[j]) <= radius[i] + radius[j] + limit
            for k in range(blocks[j])
        ]
        for i in radius
    }

    @F.pandas_udf("array<struct<first:string,second:boolean>>")
    def pairs(cell: pd.Series, key: pd.Series) -> pd.Series:
        def of(i: int, h: int) -> list[dict]:
            own = (i, h % blocks[i])
            return [
                {"first": f"{min(own, other)}{max(own, other)}", "second": own > other}
                for other in meets[i]
            ]

        return pd.Series([of(i, h) for i, h in zip(cell, key, strict=True)], dtype=object)

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        points, names = unit(matrix(batch.vector)), batch["class"].to_numpy()
        links = link_blocks(points, batch.copies.to_numpy(), batch.second.to_numpy(bool), least)
        ends = np.concatenate([*links.ends, np.empty((0, 2), np.int64)])
        some = np.flatnonzero(links.count)
        return pd.DataFrame(
            {
                "a": np.append(names[ends[:, 0]], names[some]),
                "b": np.append(names[ends[:, 1]], names[some]),
                "links": np.append(np.zeros(len(ends), np.int64), links.count[some]),
            }
        )

    found = (
        placed.select("class", "copies", "vector", F.inline(pairs("cell", "class")))
        .groupBy("first")
        .applyInPandas(compare, "a bigint, b bigint, links bigint")
        .checkpoint()
    )
    counts = found.groupBy(F.col("a").alias("class")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.where("a != b").select("a", "b"))
    named = classes.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class")
    )
    smallest = named.groupBy("component").agg(F.min("rep").alias("component_id"))
    told = (
        named.join(counts, "class", "left")
        .join(smallest, "component")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )
    return (
        rows.join(told, "vector", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
