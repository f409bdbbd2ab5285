"""Text quality from weak labels.

Several rough rules each vote that a text is good, poor or cannot be judged.
No rule is trusted: expectation-maximisation over all documents' votes
estimates how often each rule is right and how likely each combination of
votes means a good text. These posterior labels then train a linear scorer
over hashed word features, which judges texts by their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import settled

GOOD, POOR, UNSURE = 1, 0, 2
N_FEATURES = 2**16
ENDS = frozenset(".,;:?)\"'")


def _between(value: float, poor_below: float, good_above: float) -> int:
    return POOR if value < poor_below else GOOD if value > good_above else UNSURE


def votes(text: str | None) -> list[int]:
    """One vote per rule. A text without words gets only votes for poor."""
    text = text or ""
    words = text.split()
    n = len(words)
    if not n:
        return [POOR] * len(RULES)
    lengths = (len(text) - n) / n
    return [
        _between(len(set(zip(words, words[1:]))) / n, 0.4, 0.7) if n >= 8 else UNSURE,
        _between(-sum(map(eq, words, words[1:])) / n, -0.2, -0.05),
        _between(sum(map(len, filter(str.isalpha, words))) / len(text), 0.35, 0.6) if n >= 8 else UNSURE,
        _between(-sum(map(str.isupper, words)) / n, -0.3, -0.1),
        _between(-sum(w[-1] not in ENDS and not w[-1].isalnum() for w in words) / n, -0.15, -0.03),
        _between(min(lengths - 1.5, 15 - lengths), 0, 1),
    ]


# What each vote looks at, in the order of `votes`.
RULES = ("repeated word pairs", "stuttering", "plain words", "capitals", "stray symbols", "word length")


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100, false_alarms: float = 0.01) -> np.ndarray:
    """Probability that each vote pattern (rows of 0, 1, 2) means a good text.

    Expectation-maximisation over pattern counts: every rule has its own
    chance of each vote for good and for poor texts; rules are taken to err
    independently. It starts from the belief that poor texts fail in different
    ways: one vote for poor makes a text doubtful. No rule is believed to call
    more than a share `false_alarms` of the good texts poor; without that
    bound, a fault that only one rule sees would pass as a trait of good texts.
    """
    chosen = np.eye(3)[patterns]
    good = np.where((patterns == POOR).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        sides = []
        for side, weight in ((GOOD, counts * good), (POOR, counts * (1 - good))):
            chances = (np.einsum("p,prv->rv", weight, chosen) + 0.5) / (weight.sum() + 1.5)
            if side == GOOD:
                chances[:, POOR] = np.minimum(chances[:, POOR], false_alarms)
            sides.append(np.log(weight.sum() + 1) + np.einsum("prv,rv->p", chosen, np.log(chances)))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -500, 500)))
    return good


def _repeats(words: list[str]) -> tuple[int, int]:
    """How many words repeat the one before them, and how many word pairs occurred before."""
    return sum(map(eq, words, words[1:])), max(len(words) - 1, 0) - len(set(zip(words, words[1:])))


def _word_features(word: str) -> tuple[int, int]:
    """Hashed features of a word: itself and its shape (kinds of characters in order of appearance)."""
    shape = "".join(dict.fromkeys("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else c for c in word))
    return tuple(2 + crc32(x.encode("utf-8", "replace")) % (N_FEATURES - 2) for x in (word, f"shape {shape}"))


def _features(text: str) -> np.ndarray:
    """All features of a text: 0 and 1 for the two kinds of repetition, then those of its words."""
    words = text.split()
    return np.concatenate([np.repeat([0, 1], _repeats(words)), np.array([i for w in words for i in _word_features(w)], np.int64)]).astype(np.int64)


def train_scorer(sample: list[tuple[str, float]], passes: int = 8, rate: float = 0.5, seed: int = 3) -> np.ndarray:
    """Logistic regression on mean feature weights, fitted to (text, probability of good) pairs. The last weight is the bias."""
    weights, spread = np.zeros(N_FEATURES + 1), np.full(N_FEATURES + 1, 1e-4)
    rows = [(np.unique(f, return_counts=True), len(text.split()), target) for text, target in sample if len(f := _features(text))]
    for _ in range(passes):
        for i in np.random.default_rng(seed).permutation(len(rows)):
            (features, counts), n, target = rows[i]
            share = counts / n
            error = 1 / (1 + np.exp(-np.clip(weights[features] @ share + weights[-1], -50, 50))) - target
            for at, step in ((features, error * share), (-1, error)):
                spread[at] += step**2
                weights[at] -= rate * step / np.sqrt(spread[at])
    return weights


def score_quality(docs: DataFrame, sample_size: int = 4096, characters: int = 3000, threshold: float = 0.5) -> DataFrame:
    """Judge every whole text: doc_id, weak_label (posterior of its votes), score (0 to 1) and kept.

    Votes and their counts come from all documents; there are at most 3**6
    different combinations. The scorer is fitted to at most `sample_size`
    different texts, spread by hash, with up to `characters` from any part of
    each and the label of the whole text. It reads whole texts. A text without words has score 0 and is not kept. Other columns are
    not used; repeated rows are judged alike.
    """
    base = 3 ** np.arange(len(RULES))

    @F.pandas_udf("int")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([int(np.dot(votes(t), base)) for t in texts], dtype="int32")

    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    voted = settled(docs.select(text_hash.alias("h"), vote("text").alias("pattern")))
    counted = voted.groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([[r["pattern"] // b % 3 for b in base] for r in counted]).reshape(-1, len(RULES))
    posterior = {r["pattern"]: float(p) for r, p in zip(counted, fit_votes(patterns, np.array([r["count"] for r in counted], float)))} if counted else {0: 0.5}

    bucket = F.pmod("h", F.lit(sample_size))
    chosen = voted.where("h is not null").groupBy(bucket.alias("b")).agg(F.min(F.struct(F.xxhash64("h").alias("order"), "h", "pattern")).alias("s"))
    begin = F.pmod(F.xxhash64("h", F.lit(1)), F.greatest(F.char_length("text") - characters, F.lit(0)) + 1).cast("int") + 1
    # At most `sample_size` rows of three numbers, so they can go to every task.
    texts = docs.select("text").join(F.broadcast(chosen.select("b", "s.h", "s.pattern")), F.xxhash64("text") == F.col("h"))
    parts = texts.where("text is not null").groupBy("b", "pattern").agg(F.min(F.substring("text", begin, F.lit(characters))).alias("part"))
    weights = train_scorer([(r.part, posterior[r.pattern]) for r in parts.orderBy("b").collect()])
    shipped = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("struct<pattern: int, score: double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shipped.value
        known = _WordWeights(learned)
        for texts in batches:
            out = []
            for text in texts:
                words = (text or "").split()
                mean = (sum(map(known.__getitem__, words)) + np.dot(_repeats(words), learned[:2])) / max(len(words), 1) + learned[-1]
                out.append((int(np.dot(votes(text), base)), float(1 / (1 + np.exp(-np.clip(mean, -50, 50)))) if words else 0.0))
            if len(known) > 1_000_000:
                known.clear()
            yield pd.DataFrame(out, columns=["pattern", "score"])

    meaning = F.create_map(*(F.lit(x) for item in posterior.items() for x in item))
    return docs.select("doc_id", judge("text").alias("j")).select(
        "doc_id", F.element_at(meaning, F.col("j.pattern")).alias("weak_label"), "j.score", (F.col("j.score") >= threshold).alias("kept"))


class _WordWeights(dict):
    """The summed weight of a word's own and shape features."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        own, shape = _word_features(word)
        value = self[word] = float(self.weights[own] + self.weights[shape])
        return value
