from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerlens.llm import ngram_join
from ledgerlens.llm.similar_sets import mixed, sketch
from tests.llm.test_near_duplicates import expected_groups


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_matches_all_pairs(request, name):
    docs = request.getfixturevalue(name)
    got = sorted(tuple(r) for r in ngram_join.similar_documents(docs).collect())
    assert got == [r[:3] for r in expected_groups([tuple(r) for r in docs.collect()], 3, 90)]


def test_copies_with_few_changes(spark):
    # Invented texts: many copies of a few texts, each with up to four words changed, of all lengths from 1 word on.
    rand = random.Random(2)
    rows = []
    for length in [*range(1, 40), 60, 100, 150, 400]:
        base = [f"w{rand.randint(0, 300)}" for _ in range(length)]
        for _ in range(9):
            copy = list(base)
            for _ in range(rand.randint(0, 4)):
                copy[rand.randrange(length)] = f"new{rand.randint(0, 5)}"
            rows.append((len(rows), " ".join(copy[rand.randint(0, 1) :])))
    got = sorted(tuple(r) for r in ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect())
    assert got == [r[:3] for r in expected_groups(rows, 3, 90)]


@pytest.mark.parametrize("percent", [60, 75, 90, 95])
def test_similar_sets_always_share_a_signature(percent):
    rand = np.random.default_rng(percent)
    bands = ngram_join.size_bands(percent)
    linked = 0
    for size in [*range(1, 60), 150, 777, 5000]:
        for _ in range(6):
            base = mixed(rand.integers(0, 2**63, size + size // 2 + 1, dtype=np.uint64))
            changes = rand.integers(0, size * (100 - percent) // 100 + 2)
            a, b = np.unique(base[:size]), np.unique(base[changes : size + rand.integers(0, changes + 1)])
            shared = len(np.intersect1d(a, b))
            differ = len(a) + len(b) - 2 * shared
            assert sum(int(x).bit_count() for x in (sketch(a) ^ sketch(b)).view(np.uint64)) <= differ
            if differ and len(b) and 100 * shared >= percent * (shared + differ):
                linked += 1
                assert len(np.intersect1d(ngram_join.signatures(a, percent, bands), ngram_join.signatures(b, percent, bands)))
    assert linked > 20


def test_small_steps_take_few_tasks_however_many_partitions_the_session_has(spark):
    # Invented texts: copies of a few texts, each with some words changed.
    rand = random.Random(4)
    texts = [[f"w{rand.randint(0, 300)}" for _ in range(60)] for _ in range(3)]
    rows = [(i, " ".join(texts[i % 3][: 55 + i % 6] + [f"end{i % 4}"])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in held}
    try:
        for name, value in held.items():
            spark.conf.set(name, value)
        spark.sparkContext.setJobGroup("few-tasks", "few tasks")
        got = sorted(tuple(r) for r in ngram_join.similar_documents(docs).collect())
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert got == [r[:3] for r in expected_groups(rows, 3, 90)]
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup("few-tasks")]
    stages = [tracker.getStageInfo(stage) for stage in {s for job in jobs if job for s in job.stageIds}]
    assert sum(stage.numTasks for stage in stages if stage) < 2200  # with one task per partition in every step: 3119
