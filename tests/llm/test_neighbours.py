from __future__ import annotations

import numpy as np

from ledgerlens.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, block string"


def _search(spark, rows, **sizes):
    usable = neighbours.usable_vectors(spark.createDataFrame(rows, SCHEMA))
    got: dict[int, list] = {}
    for r in neighbours.nearest_neighbours(usable, usable.where("vec_id % 10 = 0"), **sizes).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def _exact(rows, query):
    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    return sorted((float(np.sqrt(((usable[query] - v) ** 2).sum())), i) for i, v in usable.items() if i != query)[:10] if query in usable else []


def test_recall_and_exact_scores(spark):
    rand = np.random.default_rng(4)
    rows = [(i, v.tolist(), None) for i, v in enumerate(rand.normal(size=(1500, 32)))]
    got = _search(spark, rows, block_size=400, query_group=40, sample_size=512)
    hits = total = 0
    for query in range(0, 1500, 10):
        exact = _exact(rows, query)
        hits += len({i for _, i in exact} & {i for i, _ in got[query]})
        total += len(exact)
        assert all(abs(score - np.linalg.norm(np.float32(rows[query][1]).astype(float) - np.float32(rows[i][1]).astype(float))) < 1e-9 for i, score in got[query])
    assert hits >= 0.9 * total


def test_copies_and_unusable_vectors(spark):
    same = [1.0, 2.0, 3.0, 4.0]
    rows = [(i, same, None) for i in range(40)] + [(40, [9.0, 0.0, 0.0, 0.0], None), (50, None, None), (60, [0.0] * 4, None), (70, [float("nan"), 1.0, 1.0, 1.0], None), (80, [None, 1.0, 1.0, 1.0], None), (90, [float("inf"), 1.0, 1.0, 1.0], None)]
    got = _search(spark, rows, block_size=15, query_group=2)
    assert set(got) == {0, 10, 20, 30, 40}
    for query in got:
        assert [i for i, _ in got[query]] == [i for _, i in _exact(rows, query)]


def test_few_and_no_vectors(spark):
    assert _search(spark, []) == {}
    few = [(10, [1.0, 0.0], None), (11, [0.0, 1.0], None), (12, [-1.0, -1.0], None)]
    assert [i for i, _ in _search(spark, few)[10]] == [11, 12]
    assert _search(spark, few[:1]) == {}


def test_codes_are_learned_from_all_ids(spark):
    rand = np.random.default_rng(9)
    tight = np.repeat(rand.normal(size=(10, 16)), 120, axis=0) + rand.normal(scale=1e-4, size=(1200, 16))
    rows = [(i, v.tolist(), None) for i, v in enumerate(np.vstack([tight, rand.normal(size=(2800, 16))]))]
    got = _search(spark, rows, sample_size=128)
    later = range(1200, 4000, 20)
    hits = sum(len({i for _, i in _exact(rows[1200:], q)} & {i for i, _ in got[q]}) for q in later)
    assert hits >= 0.9 * 10 * len(later)


def test_one_vector_of_odd_length_leaves_the_others_in(spark):
    rows = [(0, [1.0, 2.0, 3.0], None)] + [(i, [float(i), 1.0], None) for i in range(1, 31)]
    got = _search(spark, rows)
    assert set(got) == {10, 20, 30} and [i for i, _ in got[10]][:2] == [9, 11]
