"""Small invented documents with the odd cases that every corpus operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, rank string, extra array<int>"


def invented_texts(n: int, seed: int = 1) -> list[str]:
    """Made-up prose of n documents, with lines that several of them share and near copies."""
    rand = random.Random(seed)
    vocabulary = ["".join(rand.choice("aeioulnrst") for _ in range(rand.randint(2, 9))) for _ in range(300)]
    shared = [" ".join(rand.choices(vocabulary, k=9)) + "." for _ in range(4)]
    texts = []
    for i in range(n):
        lines = [" ".join(rand.choices(vocabulary, k=rand.randint(1, 14))).capitalize() + "." for _ in range(rand.randint(1, 9))]
        if i % 3 == 0:
            lines.insert(rand.randint(0, len(lines)), f" {shared[i % 4].upper()}\t")
        if i % 7 == 3:
            lines = texts[-1].split("\n")[:-1] + ["Another end."]
        texts.append("\n".join(lines))
    return texts


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    texts = invented_texts(60) + [None, "", " \t ", "É.", "\n\n", "one", "x" * 40, "word " * 9000, "ΣΑΣ Æ 12 naïve it's #tag!! 日本語テキスト", "a\x1cb c\u00a0d"]
    texts += [texts[5], texts[5], texts[8]]
    made = [(i * 3, t, ["en", "fr", None][i % 3], [None, "b", "a", "a", "é"][i % 5], None, "s", "r", [i]) for i, t in enumerate(texts)]
    return made


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def loose_docs(spark, rows):
    """The same rows with repeated rows and rows without doc_id."""
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id at all here", None, None, None, None, None, None), (None,) * 8], SCHEMA)
