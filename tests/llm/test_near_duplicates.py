from __future__ import annotations

import pytest

from ledgerlens.llm import near_duplicates


def _shingles(text, width):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\x0b", " ").replace("\x0c", " ").replace("\r", " ").split(" ") if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def expected_groups(rows, width=5, percent=75):
    sets = {r[0]: _shingles(r[1], width) for r in rows if r[0] is not None}
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((i, len(sets[i]), label[i], label[i] == i) for i in (r[0] for r in rows if r[0] is not None))


@pytest.mark.parametrize("name", ["docs", "loose_docs", "no_docs"])
def test_matches_all_pairs(request, name):
    docs = request.getfixturevalue(name)
    got = sorted(tuple(r) for r in near_duplicates.near_duplicates(docs).collect())
    assert got == expected_groups([tuple(r) for r in docs.collect()])
    assert name == "no_docs" or len({r[2] for r in got}) < len(got) - 3


def test_long_chains_and_groups_of_near_copies(spark):
    # Invented texts: a chain whose ends share nothing, and one text with a single word changed in each copy.
    words = [f"w{i}" for i in range(400)]
    chain = [(i, " ".join(words[6 * i : 6 * i + 60])) for i in range(50)]
    base = [f"v{i}" for i in range(90)]
    copies = [(100 + i, " ".join(base[:i] + [f"new{i}"] + base[i + 1 :])) for i in range(80)]
    got = sorted(tuple(r) for r in near_duplicates.near_duplicates(spark.createDataFrame(chain + copies, "doc_id bigint, text string")).collect())
    assert got == expected_groups(chain + copies)
