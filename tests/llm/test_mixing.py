from __future__ import annotations

import re

import pytest

from ledgerlens.llm import mixing


def expected_targets(sizes: dict):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(names)
    while open_:
        share = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] > 2 * sizes[s]}
        if not over:
            target |= {s: share * weight[s] for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    return target


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_targets_and_repeats(request, name):
    docs = request.getfixturevalue(name)
    rows = docs.collect()
    got = mixing.mix_sources(docs).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, mixing.mix_sources(docs.repartition(5)).collect()))
    sizes: dict = {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    target = expected_targets(sizes)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.copies <= 2
    for source in sizes:
        own = [r for r in got if r.source == source]
        taken = sum(r.copies * r["size"] for r in own)
        assert abs(taken - target[source]) <= max(r["size"] for r in own)


def test_a_source_with_one_very_large_document_meets_its_target(spark):
    # Invented sizes: one document holds a quarter of its source, the others are of all lengths.
    rows = [(i, f"s{i % 4}", "w " * (3000 if i < 4 else 20 + i * 37 % 900)) for i in range(100)]
    taken, target = {}, {}
    for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, source string, text string")).collect():
        taken[r.source] = taken.get(r.source, 0) + r["copies"] * r["size"]
        target[r.source] = r.target
        assert 0 <= r["copies"] <= 2
    assert all(abs(taken[s] - target[s]) < 0.02 * target[s] for s in taken)
