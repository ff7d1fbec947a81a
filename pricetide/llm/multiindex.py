"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised apart, each with a codebook of its own; a vector is filed
under its pair of centroids. A query walks the pairs in the order of their summed distance, with a
heap, until the lists it has opened hold enough vectors, and ranks those by their true scores.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.vectors import matrix, sampled, usable


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids of k-means over a sample."""
    centres = points[:size].copy()
    for _ in range(rounds):
        of = closest(points, centres)
        for k in range(len(centres)):
            if (of == k).any():
                centres[k] = points[of == k].mean(axis=0)
    return centres


def closest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def walk(first: np.ndarray, second: np.ndarray, held: np.ndarray, enough: float) -> np.ndarray:
    """Which centroid pairs to open, nearest first, until they hold ``enough`` vectors.

    ``first`` and ``second`` are the query's distances to the centroids of either half; ``held``
    counts the vectors of each pair.
    """
    rows, columns = np.argsort(first), np.argsort(second)
    opened = np.zeros(held.shape, bool)
    heap, seen, found = [(first[rows[0]] + second[columns[0]], 0, 0)], {(0, 0)}, 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        opened[rows[i], columns[j]] = True
        found += held[rows[i], columns[j]]
        for k, m in ((i + 1, j), (i, j + 1)):
            if k < len(rows) and m < len(columns) and (k, m) not in seen:
                seen.add((k, m))
                heapq.heappush(heap, (first[rows[k]] + second[columns[m]], k, m))
    return opened


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 20,
    centroids: int = 16,
    sample_rows: int = 4000,
    share: float = 0.7,
    block_rows: int = 16_384,
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: each query's vectors of largest inner product.

    Ranks begin at 1; ties go to the smaller id; a vector with the query's own id is left out.
    With fewer than ``neighbours`` others, all are returned. Vectors and queries that are null,
    zero, or hold null or non-finite components take no part. All vectors have one length.

    The codebooks of ``centroids`` entries are fitted on at most ``sample_rows`` vectors; every
    vector is indexed. A query opens lists that hold ``share`` of all vectors: vectors without any
    structure need a large share for high recall, clustered ones a small one. Of equal vectors only
    the smallest ids can be among the nearest, so no more than those are kept. Lists and queries
    meet in blocks of about ``block_rows`` rows each, whatever the size of a list.
    """
    copies = Window.partitionBy("vector").orderBy("id")
    rows = (
        vectors.where(usable(vector_col))
        .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .distinct()
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= neighbours + 1)
        .drop("copy")
        .checkpoint()
    )
    sample = sampled(rows, "id", "vector", sample_rows)
    if not len(sample):
        nothing = F.lit(0)
        empty = vectors.select(
            nothing.cast("bigint").alias("query_id"), nothing.alias("rank"), id_col, nothing.cast("double").alias("score")
        )
        return empty.where("false")
    half = sample.shape[1] // 2
    books = [codebook(part, centroids) for part in (sample[:, :half], sample[:, half:])]

    @F.pandas_udf("one int, two int")
    def centroid_pair(found: pd.Series) -> pd.DataFrame:
        points = matrix(found)
        halves = (points[:, :half], points[:, half:])
        return pd.DataFrame(
            {name: closest(*x) for name, x in zip(("one", "two"), zip(halves, books), strict=True)}
        )

    index = rows.withColumn("pair", centroid_pair("vector")).select("id", "vector", "pair.*")
    index = index.checkpoint()
    held = np.zeros([len(book) for book in books], np.int64)
    for one, two, count in index.groupBy("one", "two").count().collect():
        held[one, two] = count
    blocks = np.maximum(1, -(-held.sum(axis=1) // block_rows))
    enough = max(share * held.sum(), min(held.sum(), 50 * neighbours))

    @F.pandas_udf("array<struct<one:int,block:int,lists:array<int>>>")
    def plan(found: pd.Series) -> pd.Series:
        def lists(point: np.ndarray) -> list[dict]:
            score = [part @ book.T for part, book in zip((point[:half], point[half:]), books, strict=True)]
            opened = walk(*(s.max() - s for s in score), held, enough)
            return [
                {"one": i, "block": block, "lists": np.flatnonzero(opened[i]).tolist()}
                for i in np.flatnonzero(opened.any(axis=1)).tolist()
                for block in range(blocks[i])
            ]

        return pd.Series([lists(point) for point in matrix(found)], dtype=object)

    def rank(asked: pd.DataFrame, filed: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec": [], "score": []}, dtype="int64")]
        if len(asked) and len(filed):
            filed = filed.sort_values("two")
            points, ids = matrix(filed.vector), filed.id.to_numpy()
            held_here, starts = np.unique(filed.two.to_numpy(), return_index=True)
            ranges = list(zip(held_here, starts, [*starts[1:], len(ids)], strict=True))
            for at in range(0, len(asked), 256):
                some = asked.iloc[at : at + 256]
                queries_here = matrix(some.vector)
                rough = np.full((len(some), len(ids)), -np.inf)
                for two, start, end in ranges:  # only queries that open a list are compared with it
                    opens = np.flatnonzero([two in lists for lists in some.lists])
                    rough[opens, start:end] = queries_here[opens] @ points[start:end].T
                for query, own, near in zip(some.id, queries_here, rough, strict=True):
                    near[ids == query] = -np.inf
                    most = min(neighbours, len(near))
                    bar = np.partition(near, -most)[-most]
                    best = np.flatnonzero((near >= bar - 1e-9 * abs(bar)) & (near > -np.inf))
                    score = (points[best] * own).sum(axis=1)
                    order = np.lexsort((ids[best], -score))[:neighbours]
                    found.append(
                        pd.DataFrame({"query_id": query, "vec": ids[best][order], "score": score[order]})
                    )
        return pd.concat(found)

    asked = (
        queries.where(usable(vector_col))
        .select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        .dropDuplicates(["id"])
    )
    parts = 1 + asked.count() // block_rows
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    asked = asked.select("id", "vector", part, F.inline(plan("vector")))
    counts = F.element_at(F.lit(blocks.tolist()).cast("array<int>"), F.col("one") + 1)
    filed = index.withColumn("block", F.pmod(F.xxhash64("id"), counts).cast("int"))
    filed = filed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (
        asked.groupBy("one", "block", "part")
        .cogroup(filed.groupBy("one", "block", "part"))
        .applyInPandas(rank, "query_id bigint, vec bigint, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", F.col("vec").alias(id_col), "score")
    )
