"""Near-duplicate documents by min-max hashing of word shingles.

A document is the set of its runs of five words. Under each permutation of
the hash space both the smallest and the largest shingle are kept, so one
evaluation yields two values of the signature. Signature values are grouped
into bands; documents that share a band are compared on their full sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.similar_sets import ODD, mixed, similar_groups

SHINGLE_WORDS = 5
BANDS, BAND_VALUES = 40, 6


def min_max_bands(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the min-max signature of a non-empty set."""
    half = BANDS * BAND_VALUES // 2
    low, high = np.full(half, 2**64 - 1, np.uint64), np.zeros(half, np.uint64)
    for at in range(0, len(shingles), 8192):
        permuted = np.multiply.outer(ODD[:half], shingles[at : at + 8192])
        low, high = np.minimum(low, permuted.min(axis=1)), np.maximum(high, permuted.max(axis=1))
    values = mixed(np.concatenate([low, high]).reshape(BAND_VALUES, BANDS) * ODD[half : half + BAND_VALUES, None])
    return mixed(values.sum(axis=0, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets overlap by at least `percent` of their union, directly or through others.

    Returns one row per row of `docs` that has a doc_id: doc_id, n_shingles,
    component_id (the smallest doc_id of its group) and kept (whether it is
    that document). Documents without words are alone. Of a repeated doc_id
    every row is returned; they are one node. A link of just 75 percent is
    missed in about 4 of 10,000 cases, a closer one less often.
    """
    groups = similar_groups(docs, percent, SHINGLE_WORDS, min_max_bands)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
