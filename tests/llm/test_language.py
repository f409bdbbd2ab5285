from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language


def _invented(kind: str, seed: int) -> str:
    """Made-up words of two invented languages that differ in their letters and endings."""
    rand = random.Random(f"{kind}{seed}")
    letters, ends = {"north": ("aekst", ["ung", "sk"]), "south": ("aeoln", ["ino", "eza"])}[kind]
    return " ".join("".join(rand.choices(letters, k=rand.randint(2, 6))) + rand.choice(ends) for _ in range(30))


def test_held_out_accuracy_and_odd_texts(spark):
    rows = [(i, _invented(kind, i), kind) for i in range(120) for kind in ("north", "south")]
    rows += [(900, None, "north"), (901, "", "south"), (902, "12 !!", "north"), (903, _invented("north", 1) * 900, None), (904, "éèê", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(language.training_sample(docs.where("doc_id < 60"), per_language=60), passes=4)
    got = docs.where("doc_id >= 60").withColumn("p", language.predict_language(F.col("text"), model)).collect()
    held_out = [r.p.lang_pred == r.lang for r in got if r.doc_id < 900]
    assert sum(held_out) >= 0.95 * len(held_out)
    odd = {r.doc_id: r.p for r in got if r.doc_id >= 900}
    assert [odd[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "north"]
    assert odd[904].lang_pred in ("north", "south") and odd[904].n_labelled == 6
    assert all(0 <= r.p.score <= 1 for r in got)


def test_gradients_match_finite_differences():
    model = language.ByteNetwork.fresh(["a", "b", "c"], 4, 1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    codes, target = language._padded([b"ab", b"bca", b"c"]), np.array([0, 2, 1])

    def loss():
        labels, _ = model.run(codes)
        real = codes.T < 256
        return -np.log(labels[:, np.arange(3), target])[real].mean()

    grads = model.gradients(codes, target)
    for name, at in (("f_in", (97, 2)), ("f_back", (1, 5)), ("b_in", (98, 9)), ("b_back", (2, 1)), ("b_back", (0, 11)), ("out", (5, 1)), ("out_bias", (2,))):
        weight, step = model.weights[name], 1e-2
        before = weight[at]
        weight[at] = before + step
        high = loss()
        weight[at] = before - step
        low = loss()
        weight[at] = before
        assert abs((high - low) / (2 * step) - grads[name][at]) < 2e-4, name


def test_nothing_to_learn_from(no_docs, docs):
    model = language.train(language.training_sample(no_docs))
    assert {r.p.lang_pred for r in docs.select(language.predict_language(F.col("text"), model).alias("p")).collect()} == {"und"}


def test_numeric_signs_are_no_letters(spark, docs):
    model = language.train(language.training_sample(docs))
    texts = spark.createDataFrame([("½ ² ½",), ("① Ⅷ²",), ("½ word",), ("日" * 50,)], "text string")
    got = [r.p.lang_pred for r in texts.select(language.predict_language(F.col("text"), model).alias("p")).collect()]
    assert got[0] == "und" and "und" not in got[2:]


def test_long_words_are_cut_between_characters():
    pieces = language._pieces("日é" * 40)
    assert b"".join(pieces).decode() == "日é" * 40 and all(len(p) <= language.MOST_BYTES and p.decode() for p in pieces)


def test_a_chunk_that_comes_back_is_searched_for_words_once(monkeypatch):
    searched = []

    class Counting:
        def findall(self, chunk):
            searched.append(chunk)
            return plain.findall(chunk)

    plain, text = language._words, "It's ½half, NAÏVE\x1cΣΑΣ 日本語, it's\u00a0x1y " * 500 + "é" * 90
    monkeypatch.setattr(language, "_words", Counting())
    known = language._Numbers()
    numbers = known.of(text)
    assert [list(known.words)[i] for i in numbers] == plain.findall(text.lower())
    assert len(searched) == len(set(text.lower().split()))
