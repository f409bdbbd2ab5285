from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import line_dedup


def _key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def expected_lines(rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            for line in (text or "").split("\n"):
                holders[_key(line)].add(doc_id)
    out = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or len(_key(x)) < 20 or len(holders[_key(x)]) < 3 or max(holders[_key(x)]) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_matches_a_plain_loop(request, name):
    docs = request.getfixturevalue(name).withColumn("n_lines", F.lit("clash"))
    got = line_dedup.drop_repeated_lines(docs)
    assert sorted(got.columns) == sorted([*docs.columns, "n_dropped"])
    result = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got.collect()), key=repr)
    assert result == expected_lines([tuple(r) for r in docs.collect()])
    assert name == "no_docs" or sum(r[2] for r in result) > 10


def test_long_documents_and_accents(spark):
    # Invented lines: the same accented line in upper case differs beyond ASCII, so it is another line.
    shared = [f"Shared line number {i} é" for i in range(200)]
    rows = [(i, "\n".join(shared + [f"own {i}"])) for i in range(5)] + [(9, shared[7].upper() + "\n" + shared[7].replace("S", "s") + " ")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_repeated_lines(docs).collect()), key=repr)
    assert got == expected_lines(rows)
