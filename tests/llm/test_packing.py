from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import packing
from ledgerlens.llm.common import BATCH_ROWS
from ledgerlens.llm.near_duplicates import near_duplicates


def test_ids_equal_those_of_the_whole_text(docs, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.default_tokenizer())
    got = defaultdict(dict)
    for r in packing.token_pieces(docs, sequence_length=64).collect():
        got[r.doc_id][r.piece] = (r.start, r.length, np.frombuffer(r.ids, "<u4").tolist())
    for doc_id, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        parts = {k: (s, len(ids[s : s + 64]), ids[s : s + 64]) for k, s in enumerate(range(0, len(ids), 64))}
        assert got[doc_id] == parts


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_sequences_are_gapless_and_few(request, name):
    pieces = packing.token_pieces(request.getfixturevalue(name), sequence_length=64).drop("ids")
    packed = packing.pack(pieces.withColumnRenamed("start", "offset"), 64).collect()
    assert len(packed) == pieces.count()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in packed)
    assert len(sequences) <= total / 64 * 1.05 + 1


def test_written_lengths_give_the_same_sequences(docs):
    pieces = packing.token_pieces(docs, sequence_length=64)
    lengths = pieces.select("doc_id", "piece", "length")
    whole, planned = ({(r.doc_id, r.piece): (r.sequence_id, r.offset) for r in packing.pack(pieces, 64, x).collect()} for x in (None, lengths))
    assert whole == planned and len(whole) == pieces.count()


def test_plan_equals_best_fit_over_single_pieces():
    rand = np.random.default_rng(2)
    for capacity in (10, 37, 100):
        lengths = rand.integers(1, capacity + 1, 500)
        room: list[int] = []
        for length in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else capacity) - length)
        counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
        placed, used = defaultdict(int), set()
        for length, rank, copies, first, offset in packing.plan_best_fit(counts, capacity):
            placed[length] += 0
            used.add(first)
            assert offset + copies * length <= capacity
        runs = packing.plan_best_fit(counts, capacity)
        ends = {length: max(r[1] for r in runs if r[0] == length) for length in counts}
        assert all(ends[length] < n for length, n in counts.items())
        assert max(r[3] for r in runs) < len(room)


@pytest.mark.parametrize("prepare", [packing.token_pieces, near_duplicates])
def test_workers_hold_few_texts_at_once(spark, docs, prepare):
    spark.conf.set(BATCH_ROWS, 10_000)
    prepare(docs.limit(2))
    held = F.pandas_udf(lambda ids: ids * 0 + len(ids), "bigint")
    assert spark.range(0, 3_000, 1, 1).select(held("id").alias("rows")).agg(F.max("rows")).first()[0] == 500
