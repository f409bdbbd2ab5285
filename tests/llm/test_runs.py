from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm import runs


def expected_runs(words, min_length=6, min_exponent=4):
    """Every stretch, extended for each period by comparing words one by one; the smallest period wins."""
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_length, min_exponent * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def expected_words(words, found):
    return [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in found)]


def _ids(words):
    known = {w: k for k, w in enumerate(dict.fromkeys(words))}
    return np.array([*(known[w] for w in words), -1], np.int64)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=60), st.sampled_from([(6, 4), (2, 2), (12, 3), (3, 4)]))
def test_few_different_words(words, limits):
    got = sorted(((s, n, q) for (s, n), q in runs.find_runs(_ids(words), *limits).items()), key=lambda r: (r[0], r[2]))
    assert got == expected_runs(words, *limits)


def test_stretches_planted_in_random_words():
    # Made-up texts: random words with one repeated stretch, at times nested in another.
    rand = random.Random(5)
    for _ in range(300):
        words = [rand.choice("abcdefgh") for _ in range(rand.randint(0, 80))]
        for _ in range(rand.randint(1, 2)):
            at, unit = rand.randint(0, len(words)), [rand.choice("abc") for _ in range(rand.randint(1, 9))]
            words[at:at] = (unit * 9)[: rand.randint(1, 8 * len(unit))]
        got = sorted(((s, n, q) for (s, n), q in runs.find_runs(_ids(words), 6, 4).items()), key=lambda r: (r[0], r[2]))
        assert got == expected_runs(words)


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_whole_tables(spark, request, name):
    docs = request.getfixturevalue(name)
    repeated = docs.selectExpr("doc_id", "text || ' ' || repeat('Two words ', 5) || 'end'  as text", "source as runs", "extra as found")
    got = runs.periodic_runs(docs.selectExpr("doc_id", "text", "source as runs", "extra as found").union(repeated))
    assert got.columns == ["doc_id", "text", "found", "runs", "collapsed"]
    seen = 0
    for row in got.collect():
        words = (row.text or "").encode().split()
        expected = expected_runs(words) if len(words) < 2000 else [(0, len(words), 1)] if len(set(words)) == 1 else None
        if expected is not None:
            assert [tuple(r) for r in row.runs] == expected
            assert row.collapsed.encode() == b" ".join(expected_words(words, expected))
            seen += len(expected)
    assert (name == "no_docs") == (seen == 0)


def test_long_periodic_text(spark):
    # A made-up text of 300,000 words that repeats seven words, with one changed word in the middle.
    words = (["a", "b", "a", "c", "a", "b", "d"] * 42_858)[:300_000]
    words[150_000] = "x"
    row = runs.periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id bigint, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 150_000, 7), (150_001, 149_999, 7)]
    assert len(row.collapsed.split()) == 15
