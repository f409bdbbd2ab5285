"""Groups of documents with similar word-shingle sets, from keys that similar sets share.

Operators differ in the keys they make; what follows is the same for all.
Equal sets are one document from the start. Each document is first compared
with one leader only, a document of the smallest component under one of its
keys, in turns as long as enough of them find a link. That settles most of a
group of thousands of near copies in a few comparisons each. What is then left under a
key are pairs between different components. They are named only if their
sketches allow them to be similar, and compared on their full sets.

A sketch holds one bit for every value of a hash: whether an odd number of
the set's shingles has it. Two sets differ in at least as many shingles as
their sketches do in bits, so no similar pair is passed over.

Written rows are read by as many tasks as the number of sets calls for. Every
task of every step leaves files, and the turns are many small steps. Joins keep
the session's partitions, since a task that ran several would hold the buffers
of all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import TEXTS_AT_ONCE, hand_over_few_texts, measured, settled
from ledgerlens.operators.graph import connected_components

SKETCH_LONGS = 8
SETS_PER_TASK = 500  # shingle sets, or pairs of them, that one task compares
WORTHWHILE = 200  # another turn of leaders follows if more than one in so many comparisons found a link
ODD = np.random.default_rng(11).integers(1, 2**63, 512, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered while a worker reads its batches."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * ODD[-1]
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, hashes: WordHashes, shingle_words: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of `shingle_words` words; with fewer words, one for all of them.

    Words are separated by ASCII white space, and A-Z is lower-cased. Without
    words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(hashes) > 250_000:
        hashes.clear()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(len(ids), shingle_words)
    runs = np.full(len(ids) - width + 1, width, np.uint64)
    for j in range(width):
        runs += mixed(ids[j : j + len(runs)] * ODD[j])
    return np.unique(mixed(runs))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The set's sketch as signed 64-bit numbers."""
    odd = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def signed_sets(docs: DataFrame, shingle_words: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(doc_id, n_shingles, content, keys): `content` identifies the whole set; it and `keys` are null for an empty one."""

    @F.pandas_udf("struct<n_shingles: bigint, content: string, keys: array<bigint>>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                own = shingle_set(text, hashes, shingle_words)
                rows.append((len(own), xxhash.xxh3_128_hexdigest(own.tobytes()), keys_of(own).view(np.int64)) if len(own) else (0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "content", "keys"])

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def _sets_of(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("struct<shingles: array<bigint>, sketch: array<bigint>>")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                own = [shingle_set(t, hashes, shingle_words) for t in texts[at : at + TEXTS_AT_ONCE]]
                yield pd.DataFrame({"shingles": [np.sort(s.view(np.int64)) for s in own], "sketch": list(map(sketch, own))})

    return sets(text)


def _alike(percent: int):
    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for x, y in zip(left, right):
            small, large = (x, y) if len(x) < len(y) else (y, x)
            places = np.minimum(np.searchsorted(large, small), len(large) - 1)
            shared = int((large[places] == small).sum())
            found.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pd.Series(found, dtype=bool)

    return alike


def _pairs_between(keyed: DataFrame, percent: int) -> DataFrame:
    """(a, b) of documents in different components that share a key and may be similar by size and sketch."""
    a, b = (keyed.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "n_shingles", "component", "sketch"))) for x in "ab")
    different = sum(F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_LONGS))
    least = F.greatest(different, F.abs(F.col("n_shingles_a") - F.col("n_shingles_b")))
    may_be = least * (100 + percent) <= (F.col("n_shingles_a") + F.col("n_shingles_b")) * (100 - percent)
    apart = (F.col("id_a") < F.col("id_b")) & (F.col("component_a") != F.col("component_b"))
    return a.join(b, "key").where(apart & may_be).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (a, b) of `pairs` whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(_alike(percent)("left", "right")).select("a", "b")


def _relabelled(keyed: DataFrame, links: DataFrame) -> DataFrame:
    """`keyed` (key, id) with the components that `links` make."""
    found = connected_components(links, "a", "b").withColumnRenamed("component", "joined")
    joined = keyed.join(found, F.col("id") == F.col("node"), "left")
    return joined.select("key", "id", F.coalesce("joined", "id").alias("component"))


def _several_components(keyed: DataFrame) -> DataFrame:
    """Rows of keys that several components share, with the smallest id of the smallest component (`leader`)."""
    first = F.min(F.struct("component", "id")).alias("first")
    keys = keyed.groupBy("key").agg(first, F.max("component").alias("last")).where("first.component < last")
    return keyed.join(keys.select("key", F.col("first.component").alias("smallest"), F.col("first.id").alias("leader")), "key")


def _with_leaders(contested: DataFrame, turn: int) -> DataFrame:
    """(a, b): every document outside the smallest component of a key with one of its leaders, another one each turn."""
    drawn = F.min_by("leader", F.xxhash64("leader", F.lit(turn)))
    return contested.where("component <> smallest").groupBy(F.col("id").alias("b")).agg(drawn.alias("a")).select("a", "b")


def similar_groups(docs: DataFrame, percent: int, shingle_words: int, keys_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` of their union, directly or through others.

    `keys_of` gives a non-empty set its keys (unsigned 64-bit); two different
    sets are compared if they share one. Returns one row per row of `docs`
    that has a doc_id: doc_id, n_shingles and component_id (the smallest
    doc_id of its group). Documents without words are alone. Of a repeated
    doc_id every row is returned; they are one node.
    """
    hand_over_few_texts(docs.sparkSession)
    signed = settled(signed_sets(docs.where("doc_id is not null"), shingle_words, keys_of))
    same = signed.where("content is not null").groupBy("content").agg(F.min("doc_id").alias("id"))
    first = signed.select("doc_id", "content", "keys").join(same, (signed["content"] == same["content"]) & (F.col("doc_id") == F.col("id")), "left_semi")
    keyed = first.select(F.explode("keys").alias("key"), F.col("doc_id").alias("id"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    unsettled = settled(keyed.join(shared, "key"))
    named = measured(unsettled.select(F.col("id").alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(named, "doc_id")
    sets = settled(texts.select(F.col("doc_id").alias("id"), _sets_of(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))

    tasks = named.count() // SETS_PER_TASK + 1
    unsettled, sets = unsettled.coalesce(tasks), sets.coalesce(tasks)
    contested, links, turn = _several_components(unsettled.withColumn("component", F.col("id"))), None, 0
    while True:
        compared = settled(_with_leaders(contested, turn)).coalesce(tasks)
        found = settled(_confirmed(compared, sets, percent)).coalesce(tasks)
        links, turn = found if links is None else links.union(found).coalesce(tasks), turn + 1
        contested = settled(_several_components(_relabelled(unsettled, links))).coalesce(tasks)
        if found.count() * WORTHWHILE <= compared.count():
            break
    left = contested.select("key", "id", "component")
    sketches = sets.select("id", F.size("shingles").alias("n_shingles"), "sketch")
    pairs = settled(_pairs_between(settled(left.join(sketches, "id")), percent))
    links = settled(links.union(_confirmed(pairs, sets, percent))).coalesce(tasks)

    groups = connected_components(links, "a", "b")
    component = same.join(groups, F.col("id") == F.col("node"), "left").select(F.col("content").alias("of"), F.coalesce("component", "id").alias("component"))
    found = signed.join(component, F.col("content") == F.col("of"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
