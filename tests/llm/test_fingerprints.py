from __future__ import annotations

import re

from pyspark.sql import functions as F

from ledgerlens.llm import fingerprints
from ledgerlens.llm.queries import document_fingerprints


def test_peeling_recovers_every_difference(spark):
    rows = [(i, list(range(1, 1 + n)), list(range(1 + n // 3, 1 + n + n // 2))) for i, n in enumerate([0, 1, 2, 3, 5, 8, 30, 100, 700] * 12)]
    pairs = spark.createDataFrame(rows, "id int, old array<bigint>, new array<bigint>").repartition("id")
    got = {r.id: r.n_different for r in fingerprints.compare_versions(pairs, ["id"]).collect()}
    for i, old, new in rows:
        assert got.get(i, 0) == len(set(old) ^ set(new))


def test_likeness_and_next_document(docs, rows, spark, loose_docs, no_docs):
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    prepared = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("passages", fingerprints.passage_digests(F.col("text")))
    got = {r.doc_id: r for r in fingerprints.with_next_text(prepared).collect()}
    written = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_texts(prepared, ["doc_id"]).collect()}
    assert len(got) == len(rows)
    for i, doc_id in enumerate(order):
        assert got[doc_id].next_text == texts[order[(i + 1) % len(order)]]
        assert len(got[doc_id].passages) == len({p for p in re.split(r"\n|(?<=[.!?])\s+", texts[doc_id]) if p})
    prints = {}
    for doc_id, text in texts.items():
        assert prints.setdefault(text, written.get(doc_id)) == written.get(doc_id)
    for odd in (loose_docs, no_docs):
        ready = odd.select("doc_id", "text").withColumn("passages", fingerprints.passage_digests(F.col("text")))
        assert fingerprints.with_next_text(ready).count() == odd.count()


def test_likeness_can_be_decoded_from_the_returned_fingerprints(spark, loose_docs, tmp_path):
    short = [(1000 + i, f"One {i}. Two {i}. Three {i}. Four {i}. Five {i}. Six {i}.") for i in range(20)]
    docs = loose_docs.select("doc_id", "text").union(spark.createDataFrame(short, "doc_id bigint, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_fingerprints(spark, str(tmp_path)).collect()
    assert len(found) == docs.count()
    prints = [(i, f) for i, r in enumerate(found) for f in (r.fingerprint, r.edited_fingerprint)]
    table = spark.createDataFrame([(n, f) for n, (_, f) in enumerate(prints)], "n int, fingerprint string")
    read = {r.n: r.passages for r in fingerprints.read_fingerprints(table, ["n"]).collect()}
    decoded = 0
    for i, r in enumerate(found):
        old, new = read[2 * i], read[2 * i + 1]
        if old is not None and new is not None:
            decoded += 1
            assert abs(r.near_edited - (len(set(old) & set(new)) / len(set(old) | set(new)) if old or new else 1.0)) < 1e-9
    assert decoded >= 0.9 * len(found)
    assert all(r.near_edited > 0 for r in found if r.doc_id is not None and r.doc_id >= 1000)
