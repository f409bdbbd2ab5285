"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes forwards and backwards and labels every
byte position with language probabilities. It is trained in numpy by
backpropagation through time on a bounded sample of labelled documents. A
document pools the position labels of all its words; equal words have equal
labels, so each is read once per worker and counted as often as it occurs.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
MOST_BYTES = 24  # longer words are read in pieces of this many bytes
TEXTS_AT_ONCE = 256  # texts whose words a worker holds together
MOST_WORDS = 400_000  # labelled words that a worker remembers before it starts anew
MOST_CHUNKS = 200_000  # the same for chunks of text between spaces
LONGEST_CHUNK = 64  # longer chunks seldom come back and are not remembered
_signs = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isalpha() and not c.isdecimal())  # as ½ and ²
_words = re.compile(rf"[^\W\d_{_signs}]+")


@dataclass
class ByteNetwork:
    """Weights: per direction the byte inputs (257 x 3h), recurrent weights (h x 3h) and biases; then the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, seed: int) -> ByteNetwork:
        random = np.random.default_rng(seed)
        weights = {"out": random.normal(0, 0.3, (2 * hidden, len(languages))), "out_bias": np.zeros(len(languages))}
        for way in "fb":
            weights[f"{way}_in"] = random.normal(0, 0.3, (257, 3 * hidden))
            weights[f"{way}_back"] = random.normal(0, 1 / np.sqrt(hidden), (hidden, 3 * hidden))
        return cls(languages, {k: v.astype(np.float32) for k, v in weights.items()})

    def run(self, codes: np.ndarray) -> tuple[np.ndarray, dict]:
        """Label probabilities (time x words x languages) for padded words (words x time; 256 is padding)."""
        w, trace = self.weights, {}
        for way, steps in (("f", range(codes.shape[1])), ("b", range(codes.shape[1] - 1, -1, -1))):
            hidden = w[f"{way}_back"].shape[0]
            state = np.zeros((len(codes), hidden), np.float32)
            states = np.zeros((codes.shape[1], len(codes), hidden), np.float32)
            kept = {}
            for t in steps:
                given, back = w[f"{way}_in"][codes[:, t]], state @ w[f"{way}_back"]
                gates = 1 / (1 + np.exp(-(given[:, : 2 * hidden] + back[:, : 2 * hidden])))
                update, reset = gates[:, :hidden], gates[:, hidden:]
                fresh = np.tanh(given[:, 2 * hidden :] + reset * back[:, 2 * hidden :])
                real = (codes[:, t] < 256)[:, None]
                kept[t] = (state, update, reset, fresh, back[:, 2 * hidden :], real)
                state = np.where(real, update * state + (1 - update) * fresh, state)
                states[t] = state
            trace[way] = (states, kept, steps)
        both = np.concatenate([trace["f"][0], trace["b"][0]], axis=2)
        scores = both @ w["out"] + w["out_bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        return scores / scores.sum(axis=2, keepdims=True), {**trace, "both": both}

    def gradients(self, codes: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all real byte positions, by backpropagation through time."""
        w, (labels, trace) = self.weights, self.run(codes)
        real = (codes < 256).T[:, :, None]
        error = (labels - np.eye(len(self.languages), dtype=np.float32)[target]) * real / real.sum()
        grads = {"out": np.einsum("twh,twl->hl", trace["both"], error), "out_bias": error.sum(axis=(0, 1))}
        above = error @ w["out"].T
        hidden = w["f_back"].shape[0]
        for way, part in (("f", slice(0, hidden)), ("b", slice(hidden, None))):
            _, kept, steps = trace[way]
            into, back = np.zeros_like(w[f"{way}_in"]), np.zeros_like(w[f"{way}_back"])
            carried = np.zeros((len(codes), hidden), np.float32)
            for t in reversed(steps):
                state, update, reset, fresh, recalled, now = kept[t]
                total = carried + above[t][:, part]
                live = total * now
                d_fresh = live * (1 - update) * (1 - fresh**2)
                d_update = live * (state - fresh) * update * (1 - update)
                d_reset = d_fresh * recalled * reset * (1 - reset)
                d_given = np.concatenate([d_update, d_reset, d_fresh], axis=1)
                d_back = np.concatenate([d_update, d_reset, d_fresh * reset], axis=1)
                np.add.at(into, codes[:, t], d_given)
                back += state.T @ d_back
                carried = np.where(now, live * update, total) + d_back @ w[f"{way}_back"].T
            grads[f"{way}_in"], grads[f"{way}_back"] = into, back
        return grads

    def label_words(self, words: list[str]) -> np.ndarray:
        """Summed log-probabilities of the byte positions of each word, per language, and the number of positions."""
        pieces = [(i, piece) for i, word in enumerate(words) for piece in _pieces(word)]
        out = np.zeros((len(words), len(self.languages) + 1), np.float32)
        pieces.sort(key=lambda p: len(p[1]))
        for at in range(0, len(pieces), 2048):
            part = pieces[at : at + 2048]
            codes = _padded([b for _, b in part])
            labels, _ = self.run(codes)
            real = (codes < 256).T[:, :, None]
            sums = np.concatenate([(np.log(labels + 1e-6) * real).sum(axis=0), real.sum(axis=0)], axis=1)
            np.add.at(out, [i for i, _ in part], sums)
        return out


def _pieces(word: str) -> list[bytes]:
    """The word's bytes, in pieces of up to MOST_BYTES that end between characters."""
    whole = word.encode("utf-8", "replace")
    cuts = [0]
    while len(whole) - cuts[-1] > MOST_BYTES:
        end = cuts[-1] + MOST_BYTES
        while whole[end] & 0xC0 == 0x80:
            end -= 1
        cuts.append(end)
    return [whole[a:b] for a, b in zip(cuts, [*cuts[1:], None])]


def _padded(words: list[bytes]) -> np.ndarray:
    codes = np.full((len(words), max(map(len, words))), 256, np.int64)
    for row, word in zip(codes, words):
        row[: len(word)] = np.frombuffer(word, np.uint8)
    return codes


def train(sample: list[tuple[str, str]], hidden: int = 8, batch: int = 256, passes: int = 1, seed: int = 5, rate: float = 0.01) -> ByteNetwork:
    """Fit a network to (language, text) pairs. The same sample gives the same network."""
    languages = sorted({language for language, _ in sample})
    model, random = ByteNetwork.fresh(languages, hidden, seed), np.random.default_rng(seed)
    words = sorted(
        ((piece, languages.index(language)) for language, text in sample for w in _words.findall(text.lower()) for piece in _pieces(w)),
        key=lambda x: len(x[0]),
    )
    batches = [words[i : i + batch] for i in range(0, len(words), batch)]
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    spread = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for _ in range(passes if len(languages) > 1 else 0):
        for i in random.permutation(len(batches)):
            step += 1
            grads = model.gradients(_padded([w for w, _ in batches[i]]), np.array([t for _, t in batches[i]]))
            for k, g in grads.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                model.weights[k] = (model.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def training_sample(labelled: DataFrame, per_language: int = 400, characters: int = 500) -> list[tuple[str, str]]:
    """Up to `per_language` documents of each language, spread by a hash of doc_id, with a stretch of `characters` of each text.

    `labelled` holds doc_id, text and lang; rows without text or language are
    not used. This bounded sample only fits the network; predictions read
    whole texts.
    """
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit(2)), 1 + F.greatest(F.char_length("text") - characters, F.lit(0)))
    snippet = F.struct(F.xxhash64("doc_id", F.lit(1)).alias("h"), F.substring("text", start.cast("int"), F.lit(characters)).alias("text"))
    spread = (
        labelled.where("text is not null and lang is not null")
        .groupBy("lang", F.pmod(F.xxhash64("doc_id"), F.lit(per_language)).alias("bucket"))
        .agg(F.min(snippet).alias("s"))
    )
    return [(r.lang, r.text) for r in spread.select("lang", "bucket", "s.text").orderBy("lang", "bucket").collect()]


def predict_language(text: Column, model: ByteNetwork) -> Column:
    """Struct (lang_pred, score, n_labelled) for whole texts.

    The score is the pooled probability of the predicted language, n_labelled
    the number of byte positions read. A null text or one without letters is
    `und` with score 0, and so is every text if nothing could be learned.
    """
    languages, weights = model.languages, model.weights

    @F.pandas_udf("struct<lang_pred: string, score: double, n_labelled: bigint>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network, known, table = ByteNetwork(languages, weights), _Numbers(), np.zeros((0, len(languages) + 1), np.float32)
        for texts in batches:
            rows = []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                if len(known.words) > MOST_WORDS:
                    known, table = _Numbers(), table[:0]
                used = [known.of(t) if languages else () for t in texts[at : at + TEXTS_AT_ONCE]]
                if len(known.words) > len(table):
                    table = np.concatenate([table, network.label_words(list(islice(known.words, len(table), None)))])
                rows += [_pool(table, u, languages) if len(u) else (UNKNOWN, 0.0, 0) for u in used]
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "n_labelled"])

    return predict(text)


class _Numbers(dict):
    """The numbers of the words in each chunk between spaces; `words` numbers the words as they come up.

    No word crosses white space, so a text's words are those of its chunks in
    a row, and a chunk that comes back is not searched for words again.
    """

    def __init__(self):
        self.words: dict[str, int] = {}

    def __missing__(self, chunk: str) -> tuple[int, ...]:
        numbers = tuple([self.words.setdefault(word, len(self.words)) for word in _words.findall(chunk)])
        if len(chunk) <= LONGEST_CHUNK:
            self[chunk] = numbers
        return numbers

    def of(self, text: str | None) -> np.ndarray:
        if len(self) > MOST_CHUNKS:
            self.clear()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, (text or "").lower().split())), np.int32)


def _pool(table: np.ndarray, used: np.ndarray, languages: list[str]) -> tuple[str, float, int]:
    sums = sum(table[used[at : at + 65_536]].sum(axis=0, dtype=np.float64) for at in range(0, len(used), 65_536))
    scores = sums[:-1] - sums[:-1].max()
    best = int(scores.argmax())
    return languages[best], float(1 / np.exp(scores).sum()), int(sums[-1])
