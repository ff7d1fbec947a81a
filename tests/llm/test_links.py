"""Near duplicates, nearest neighbours and web archives against brute force."""

from __future__ import annotations

import hashlib

import numpy as np

from pricetide.llm import covertree, multiindex, simhash, warc
from pricetide.llm.components import connected_components


def classes(linked: np.ndarray) -> list[int]:
    """The smallest row that links reach from each row."""
    found = np.arange(len(linked))
    while True:
        new = np.minimum(found, np.where(linked, found, len(found)).min(axis=1))
        if (new == found).all():
            return found.tolist()
        found = new


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (0, 1)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_fingerprints_within_the_distance_are_linked(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-(2**63), 2**63, 60)]
    for _ in range(500):  # near copies of near copies, up to six bits away
        flips = rng.choice(64, rng.integers(1, 7), replace=False)
        prints.append(simhash.signed((prints[rng.integers(len(prints))] % 2**64) ^ sum(1 << int(b) for b in flips)))
    prints = sorted(set(prints))
    bits = np.array(prints, np.int64)
    expected = classes(np.bitwise_count((bits[:, None] ^ bits).view(np.uint64)) <= 4)
    rows = simhash.link_fingerprints(spark.createDataFrame([(x,) for x in prints], "fp bigint"), 4).collect()
    found = {r.fp: r.component for r in rows}
    assert [found.get(x, x) for x in prints] == [prints[k] for k in expected]


def test_near_duplicate_texts_of_odd_rows(spark):
    rows = [(3, "A b c d e"), (5, "a B\tc d e"), (7, None), (8, " \n"), (9, "x"), (None, "x"), (9, "x")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 9), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9), (9, 9)
    ]


def embeddings(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 16))
    near = points[rng.integers(0, 40, 200)] + rng.normal(size=(200, 16)) * rng.uniform(0, 0.6, (200, 1))
    points = np.concatenate([points, near, points[:30]])
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16)]
    return points, spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")


def test_cover_trees_find_exactly_the_near_vectors(spark):
    points, vectors = embeddings(spark)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    found = covertree.near_duplicates(vectors, pivots=3, block_rows=60).orderBy("vec_id").collect()
    assert [r.n_links for r in found] == [*(linked.sum(axis=1) - 1), 0, 0, 0, 0]
    assert [r.component_id for r in found] == [*classes(linked), 1000, 1001, 1002, 1003]
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert covertree.near_duplicates(vectors.limit(0)).count() == 0


def test_multi_index_recall_and_full_search(spark):
    points, vectors = embeddings(spark)
    queries = vectors.where("vec_id % 20 = 0")
    scores = points @ points.T
    for share, least in ((1.0, 1.0), (0.7, 0.9)):
        rows = multiindex.nearest(vectors, queries, neighbours=5, centroids=8, share=share, block_rows=10).collect()
        found = {(r.query_id, r["rank"]): r.vec_id for r in rows}
        hits = 0
        for q in range(0, len(points), 20):
            best = [k for k in np.lexsort((np.arange(len(points)), -scores[q].round(9))) if k != q][:5]
            hits += len({found[q, k] for k in range(1, 6)} & set(best))
        assert hits >= least * len(found)
    assert multiindex.nearest(vectors.limit(3), queries, neighbours=5).count() == 2 + 3 * (len(range(0, len(points), 20)) - 1)


def test_archives_give_back_every_page(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(4, "http://www.b.org/x", long), (2, "https://a.org/y", long), (9, None, None), (5, "http://b.org/", "short"),
            (6, "http://b.org/", "short"), (7, "no url\n", ""), (None, "http://c.org", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.write_archives(pages.repartition(3), f"{tmp_path}/archives", file_records=2)
    found = warc.merge_runs(warc.index_archives(spark, f"{tmp_path}/archives")).collect()
    assert [r.url_key for r in found] == sorted(r.url_key for r in found)
    by_id = {r.record_id.removeprefix(warc.RECORD): r for r in found}
    assert len(found) == len(rows)
    for page, _, html in rows:
        body, row = (html or "").encode(), by_id[str(page or "")]
        assert (row.payload_bytes, row.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert row.refers_to == (f"{warc.RECORD}2" if page == 4 else None)


def test_loser_tree_merges_any_number_of_runs():
    rng = np.random.default_rng(1)
    for count in range(9):
        runs = [sorted((int(x),) for x in rng.integers(0, 50, rng.integers(0, 9))) for _ in range(count)]
        assert list(warc.LoserTree([iter(run) for run in runs])) == sorted(x for run in runs for x in run)


def test_no_vectors_have_no_neighbours(spark):
    _, vectors = embeddings(spark)
    for none in (vectors.limit(0), vectors.where("vec_id >= 1000")):
        found = multiindex.nearest(none, vectors)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0
