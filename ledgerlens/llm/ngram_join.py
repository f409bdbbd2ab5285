"""Similarity join of documents on their word n-grams, by partition and enumeration.

Sets of similar size fall into one size band or two neighbouring ones. Within
a band, two sets that are similar enough differ in at most k elements. The
hash space is divided into so many groups of parts that at least one group
holds no more than one of these differences. Leaving out each part of a
group in turn therefore gives, for one group and one part, the same rest of
both sets. Hashes of all these rests are the signatures: sufficiently similar
sets are sure to share one, and other sets seldom do.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
from pyspark.sql import DataFrame

from ledgerlens.llm.similar_sets import ODD, mixed, similar_groups

PARTS = 2  # parts of a group, of which one is left out; more parts make rarer signatures, but more of them


def size_bands(percent: int, largest: int = 2**40) -> list[int]:
    """The smallest size of each band; a band ends where a set can't be similar to its smallest sets any more."""
    lows = [1]
    while lows[-1] <= largest:
        lows.append(lows[-1] * 100 // percent + 1)
    return lows


def signatures(shingles: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """Signatures of a non-empty set, for its own band and, if larger partners reach it, the next one.

    Where only equal sets are similar enough, there are none.
    """
    own = bisect_right(bands, len(shingles)) - 1
    made = [np.zeros(0, np.uint64)]
    for band in (own, own + 1):
        most_different = 2 * (bands[band + 1] - 1) * (100 - percent) // (100 + percent)
        if not most_different or 100 * len(shingles) < percent * bands[band]:
            continue
        groups = most_different // 2 + 1
        sums = np.zeros(groups * PARTS, np.uint64)
        np.add.at(sums, ((shingles >> np.uint64(20)) % np.uint64(len(sums))).astype(np.int64), mixed(shingles * ODD[0]))
        parts = mixed(sums.reshape(groups, PARTS) + ODD[1 : 1 + PARTS])
        rests = parts.sum(axis=1, dtype=np.uint64, keepdims=True) - parts
        names = np.arange(rests.size, dtype=np.uint64) + np.uint64(band << 40)
        made.append(mixed(rests.ravel() + names * ODD[-2]))
    return np.concatenate(made)


def similar_documents(docs: DataFrame, percent: int = 90, words: int = 3) -> DataFrame:
    """Link documents whose sets of `words`-grams overlap by at least `percent` of their union.

    Returns one row per row of `docs` that has a doc_id: doc_id, n_shingles
    (size of its set) and component_id, the smallest doc_id that links lead
    to, itself included. A text with fewer words is one n-gram; one without
    words links with nothing. No link is missed. Rows that repeat a doc_id
    are one node.
    """
    bands = size_bands(percent)
    return similar_groups(docs, percent, words, lambda shingles: signatures(shingles, percent, bands))
