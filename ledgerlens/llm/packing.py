"""Best-fit packing of tokenised documents into training sequences.

The plan is made over counts, not documents: Spark counts how many pieces
have each length, the best-fit rule runs over that histogram (one entry per
length at most), and every piece then takes the planned slot that belongs to
its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import TEXTS_AT_ONCE, hand_over_few_texts, rank_within

PIECES = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
ROWS_PER_SLICE = 500


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _TokenIds(dict):
    """Token ids (little-endian 32-bit) of the chunks between spaces, remembered while a task runs.

    The vocabulary drops white space and never merges across it, so a text's
    ids are those of its chunks in a row. Letters followed by punctuation are
    two separate words of the vocabulary and are looked up as such. Words of
    small ASCII letters go straight to the vocabulary's model, since nothing
    before it changes or splits them.
    """

    def __init__(self, definition: str, most: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.model = self.tokenizer.model

    def encode(self, text: str) -> bytes:
        if text.isascii() and text.isalpha() and text.islower():
            return array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(PUNCTUATION)
        word = stem.lower()
        if stem.isalpha() and word.isalpha() and word != chunk and "Σ" not in stem:
            tail = chunk[len(stem) :]
            ids = self[word] + (self[tail] if tail else b"")
        else:
            ids = self.encode(chunk) if chunk else b""
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        if len(self) > self.most:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, sequence_length: int = 2048, end_id: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tokenise whole texts and cut documents longer than a sequence into pieces.

    A document is its token ids followed by `end_id`. Returns one row per
    piece: doc_id, piece (from 0), start (ids of the document before it),
    length and ids (unsigned 32-bit, little-endian), then the columns named in
    `keep`. A null or empty text is the end id alone; other columns of `docs`
    are not used.
    """
    hand_over_few_texts(docs.sparkSession)
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        definition = file.read()
    end = array("I", [end_id]).tobytes()

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = _TokenIds(definition)
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                rows = []
                for text in texts[at : at + TEXTS_AT_ONCE]:
                    ids = known.of(text or "") + end
                    rows.append([
                        {"piece": k, "start": k * sequence_length, "length": len(part) // 4, "ids": part}
                        for k, part in enumerate(ids[i : i + 4 * sequence_length] for i in range(0, len(ids), 4 * sequence_length))
                    ])
                yield pd.Series(rows)

    return docs.select("doc_id", *keep, F.explode(cut("text")).alias("p")).select("doc_id", "p.*", *keep)


def plan_best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Pieces of one length go, longest first, to the sequences with the least
    room that still fits them. Sequences filled alike stay one range, so the
    work depends on the number of lengths, not of pieces. Returns runs
    (length, first rank, copies per sequence, first sequence, offset).
    """
    runs: list[tuple[int, int, int, int, int]] = []
    rooms: list[int] = []
    ranges: dict[int, list[tuple[int, int]]] = {}
    sequences = 0

    def put_back(room: int, first: int, count: int) -> None:
        if count:
            if room not in ranges:
                insort(rooms, room)
                ranges[room] = []
            ranges[room].append((first, count))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, (first, count) = capacity, (sequences, -(-left // (capacity // length)))
                sequences += count
            else:
                room = rooms[at]
                first, count = ranges[room].pop()
                if not ranges[room]:
                    del ranges[room], rooms[at]
            copies = min(room // length, left)
            filled = min(count, left // copies)
            runs.append((length, rank, copies, first, capacity - room))
            put_back(room - copies * length, first, filled)
            put_back(room, first + filled, count - filled)
            rank += filled * copies
            left -= filled * copies
    return runs


def pack(pieces: DataFrame, sequence_length: int = 2048, lengths_of: DataFrame | None = None) -> DataFrame:
    """Give every piece its place: `pieces` plus sequence_id and offset.

    `pieces` needs doc_id, piece and length (1 to `sequence_length`); all its
    columns stay, except that its own sequence_id and offset are replaced.
    Places in a sequence are gapless from 0. Repeated rows are packed once each.
    The plan needs only doc_id, piece and length; it reads them twice from
    `lengths_of`, a written table of the same pieces, or else from `pieces`
    itself, which should be a written one then.
    """
    pieces = pieces.drop("sequence_id", "offset")
    planned = pieces if lengths_of is None else lengths_of
    counts = {row["length"]: row["count"] for row in planned.groupBy("length").count().collect()}
    runs = sorted(plan_best_fit(counts, sequence_length))
    lengths, ranks, copies, firsts, offsets = (np.array(x, dtype=np.int64) for x in zip(*runs)) if runs else [np.zeros(0, np.int64)] * 5
    begins = {length: int(np.searchsorted(lengths, length)) for length in counts}
    ends = {length: int(np.searchsorted(lengths, length, side="right")) for length in counts}

    @F.pandas_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for size in length.unique():
            mine, a, b = (length == size).to_numpy(), begins[size], ends[size]
            own = rank.to_numpy()[mine]
            run = a + np.searchsorted(ranks[a:b], own, side="right") - 1
            row, column = np.divmod(own - ranks[run], copies[run])
            sequence[mine], offset[mine] = firsts[run] + row, offsets[run] + column * size
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    slices = F.lit(1)
    if counts:
        known = F.create_map(*(F.lit(x) for item in counts.items() for x in (item[0], item[1] // ROWS_PER_SLICE + 1)))
        slices = F.element_at(known, F.col("length"))
    ranked = rank_within(pieces, ["length"], slices, ["doc_id", "piece"], planned)
    return ranked.withColumn("slot", place("length", "rank")).select(*pieces.columns, "slot.*")
