from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(digests):
    """The root and, for each leaf, its (left, right) siblings level by level; one plain loop per level."""
    steps, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        above, groups = [], []
        for a in range(0, len(digests), 16):
            run = digests[a : a + 16]
            for k, leaves in enumerate(owners[a : a + 16]):
                for i in leaves:
                    steps[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(_hash("".join(run)))
            groups.append([i for leaves in owners[a : a + 16] for i in leaves])
        digests, owners = above, groups
    return digests[0], steps


def expected_manifest(rows):
    """{(doc_id, leaf): (subroot, root, steps)} for rows (doc_id, source, leaf)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[source] = (own, *_tree([r[2] for r in own]))
    root, last = _tree([trees[s][1] for s in sources])
    return sorted(
        (str(r[0]), r[2], subroot, root, own_steps + last[k])
        for k, s in enumerate(sources) for own, subroot, steps in [trees[s]] for r, own_steps in zip(own, steps))


def _manifest(docs):
    leaves = docs.withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("source"), F.col("text")))
    return leaves, merkle.build_manifest(leaves, "leaf", "source", "doc_id")


@pytest.mark.parametrize("name", ["docs", "loose_docs"])
def test_equals_a_plain_tree(request, name):
    leaves, manifest = _manifest(request.getfixturevalue(name))
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in manifest.collect())
    assert got == expected_manifest([(r.doc_id, r.source, r.leaf) for r in leaves.collect()])
    assert set(leaves.columns) < set(manifest.columns)


def test_leaf_digest_tells_null_from_text(spark):
    values = [(None, "a"), ("-", "a"), ("", "a"), ("a", None), ("é1:", "a")]
    got = [r.d for r in spark.createDataFrame(values, "a string, b string").select(merkle.digest(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [_leaf(*v) for v in values] and len(set(got)) == len(values)


def test_groups_larger_than_a_stretch(spark):
    # Made-up digests: one group of 9,000 rows, one of a single row and one of 17, in shuffled order.
    sizes = {"big": 9000, None: 1, "é": 17}
    rows = [(i * 7919 % 100_003, s, _hash(f"{s}{i}")) for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumn("root", F.lit("replaced"))
    manifest = merkle.build_manifest(table, "leaf", "source", "doc_id")
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in manifest.collect())
    assert got == expected_manifest(rows)


def test_folding_finds_changed_rows(docs):
    _, manifest = _manifest(docs)
    changed = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    rows = manifest.select("doc_id", "root", merkle.fold(changed, F.col("steps")).alias("found")).collect()
    assert all((r.found == r.root) == (r.doc_id % 2 == 1) for r in rows) and rows


def test_empty_and_single(spark, no_docs):
    assert _manifest(no_docs)[1].count() == 0
    one = spark.createDataFrame([(None, None, "x")], "doc_id bigint, source string, text string")
    row = _manifest(one)[1].first()
    assert row.leaf == row.subroot == row.root and row.steps == []
