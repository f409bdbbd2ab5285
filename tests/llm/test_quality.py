from __future__ import annotations

import random

import numpy as np

from ledgerlens.llm import quality
from tests.llm.conftest import invented_texts


def test_votes_that_err_independently_are_told_apart():
    rand = np.random.default_rng(0)
    truth = rand.random(20000) < 0.8
    cast = np.stack([np.where(rand.random(20000) < p, truth, 1).astype(int) for p in (0.9, 0.7, 0.5)], axis=1)
    patterns, at, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    good = quality.fit_votes(patterns, counts.astype(float))[at.ravel()]
    assert ((good > 0.5) == truth).mean() > 0.95


def test_damaged_texts_are_found(spark, docs, no_docs):
    # Made-up prose, a quarter of it damaged on purpose: shouted, stuttered or full of stray symbols.
    rand, rows = random.Random(3), []
    texts = invented_texts(1200, seed=9)
    for i, text in enumerate("\n".join(texts[i::400]) for i in range(400)):
        damage = [str.upper, lambda t: " ".join(w for w in t.split() for _ in range(4)), lambda t: t.replace(" ", "$%& ")][i % 3]
        rows.append((i, damage(text) if i % 4 == 0 else text, i % 4 != 0))
    rand.shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, score boolean")
    got = {r.doc_id: r.kept for r in quality.score_quality(frame).collect()}
    assert sum(got[i] == good for i, _, good in rows) >= 0.95 * len(rows)
    odd = {r.doc_id: r for r in quality.score_quality(docs).collect()}
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 and r.weak_label is not None for r in odd.values())
    assert not odd[180].kept and odd[180].score == 0
    assert quality.score_quality(no_docs).collect() == []


def test_damage_far_into_a_text_counts(spark):
    # Made-up prose; every fourth text is full of stray symbols after its first 300 characters.
    texts = invented_texts(2400, seed=5)
    whole = [" ".join(texts[i::300]) for i in range(300)]
    rows = [(i, t[:300] + t[300:].replace(" ", "$%& ") if i % 4 == 0 else t) for i, t in enumerate(whole)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.kept for r in quality.score_quality(frame, characters=300).collect()}
    assert sum(got[i] == (i % 4 != 0) for i, _ in rows) >= 0.95 * len(rows)
