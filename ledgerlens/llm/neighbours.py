"""Nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes through rotations learned so that the signs lose
little (alternating between the codes and the best rotation). A code is split
into bytes and every byte is indexed. By the pigeonhole principle, a code
within Hamming radius r of a query agrees with it in at least one byte up to
r // n_bytes bits, so probing the near values of every byte finds all codes
within the radius; those are then ranked by their exact distance.

Vectors are dealt into blocks of bounded size and queries into groups of
bounded size; each block indexes its own vectors and answers every group, and
the best of all blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score double"
_BIT_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)[None])


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, embedding) of rows whose vector has only finite components and is not all zero."""
    values = F.col(embedding)
    return vectors.select(F.col(vec_id).alias("vec_id"), values.cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists(values, lambda x: x != 0)
    )


def learn_codes(sample: np.ndarray, n_bits: int, seed: int = 7, rounds: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection (dimensions x n_bits) whose signs are the codes; one learned rotation per run of dimensions."""
    centre = sample.mean(axis=0)
    points, random = sample - centre, np.random.default_rng(seed)
    rotations = []
    while sum(r.shape[1] for r in rotations) < n_bits:
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(points @ rotation).T @ points)
            rotation = (left @ right).T
        rotations.append(rotation)
    return centre, np.hstack(rotations)[:, :n_bits]


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, share: float) -> int:
    """The Hamming radius that holds `share` of the sample's own k nearest neighbours, found by brute force."""
    radii = []
    for i in range(0, len(sample), max(1, len(sample) // 500)):
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[1 : k + 1]
        radii.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    return int(np.quantile(np.concatenate(radii), share)) if len(sample) > 1 else 0


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, n_bits: int = 128, recall: float = 0.97,
    sample_size: int = 8192, block_size: int = 8192, query_group: int = 4096,
) -> DataFrame:
    """The `k` nearest vectors found for every query, by Euclidean distance in double precision.

    Both tables hold (vec_id, embedding) as `usable_vectors` returns them. A
    query's own vec_id is no candidate; ties go to the smaller vec_id; a query
    with fewer than k candidates gets all of them. A row repeated in all
    values counts once. Codes and radius are learned from at most
    `sample_size` vectors, spread by hash over all ids; every vector is
    indexed. Vectors of another length than the most frequent one take no part.
    Returns query_id, rank (from 1), vec_id, score.
    """
    lengths = vectors.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), "width").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    fits = F.size("embedding") == usual.width
    one_of_each = F.struct(F.xxhash64("vec_id", F.lit(1)).alias("h"), "vec_id", "embedding")
    spread = vectors.where(fits).groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(sample_size)).alias("b")).agg(F.min(one_of_each).alias("v"))
    sample = np.array([r.embedding for r in spread.select("v.vec_id", "v.embedding").orderBy("vec_id").collect()])
    centre, projection = learn_codes(sample, n_bits)

    def encode(points: np.ndarray) -> np.ndarray:
        return np.packbits((points - centre) @ projection > 0, axis=1)

    radius = learn_radius(sample, encode(sample), k, recall)
    blocks = usual.n // block_size + 1
    groups = queries.count() // query_group + 1

    def search(points: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if points.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_block(points, asked, encode, radius, k)

    indexed = vectors.where(fits).distinct().withColumns({
        "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "query_group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    asked = queries.where(fits).distinct().withColumns({
        "query_group": F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"), "block": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))})
    found = indexed.groupBy("block", "query_group").cogroup(asked.groupBy("block", "query_group")).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search_block(points: pd.DataFrame, asked: pd.DataFrame, encode, radius: int, k: int) -> pd.DataFrame:
    """Answer all queries from one block. Equal vectors are compared once and stand for their k + 1 smallest ids."""
    points = points.sort_values("vec_id", kind="stable")
    ids = points["vec_id"].to_numpy()
    vectors, member = np.unique(np.stack(points["embedding"].to_numpy()), axis=0, return_inverse=True)
    by_vector = np.argsort(member.ravel(), kind="stable")
    begins = np.searchsorted(member.ravel()[by_vector], np.arange(len(vectors) + 1))
    codes = encode(vectors)
    order = np.argsort(codes, axis=0, kind="stable")
    starts = np.stack([np.searchsorted(codes[order[:, j], j], np.arange(257)) for j in range(codes.shape[1])])
    out: list[tuple[int, int, float]] = []
    targets, query_of = np.unique(np.stack(asked["embedding"].to_numpy()), axis=0, return_inverse=True)
    ranked = {}
    for i, code in enumerate(encode(targets)):
        reach, near = radius, np.zeros(0, np.int64)
        while True:
            close = _BIT_DISTANCE[code] <= reach // len(code)
            lists = [order[starts[j, v] : starts[j, v + 1], j] for j in range(len(code)) for v in np.flatnonzero(close[j])]
            hit = np.zeros(len(codes), bool)
            hit[np.concatenate(lists)] = True
            near = np.flatnonzero(hit)
            near = near[np.bitwise_count(codes[near] ^ code).sum(axis=1) <= reach]
            if (begins[near + 1] - begins[near]).sum() > k or len(near) == len(codes):
                break
            reach += len(code)
        distance = np.sqrt(((vectors[near] - targets[i]) ** 2).sum(axis=1))
        best = np.argsort(distance, kind="stable")
        cut = best[distance[best] <= distance[best[min(k, len(best) - 1)]]]
        ranked[i] = sorted((distance[b], int(v)) for b in cut for v in ids[by_vector[begins[near[b]] : begins[near[b] + 1]][: k + 1]])[: k + 1]
    for query, i in zip(asked["vec_id"].to_numpy(), query_of.ravel()):
        out += [(query, v, d) for d, v in [x for x in ranked[i] if x[1] != query][:k]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
