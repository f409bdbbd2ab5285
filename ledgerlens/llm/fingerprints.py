"""Document fingerprints as invertible Bloom lookup sketches of passages.

A text's passages (its sentences and lines) are hashed, and each digest is
added by exclusive-or to one cell in each of three tables. Subtracting the
sketches of two versions cancels what they share. A cell that then holds a
single digest can be read off; taking that digest out of its other cells
frees more, until all differing passages are recovered. If some stay tangled,
the pair is sketched again with larger tables and other cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import settled

TABLES = 3
PASSAGE_END = r"\n|(?<=[.!?])\s+"


def passage_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's passages, none for an empty text."""
    passages = F.filter(F.split(text, PASSAGE_END), lambda p: p != "")
    return F.array_distinct(F.transform(passages, lambda p: F.xxhash64(p)))


def table_slots(n: Column) -> Column:
    """Cells per table of the fingerprint of `n` passages: a power of two, at least `n` and 8."""
    return F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(n, F.lit(8))))).cast("long")


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add `next_text` and `next_passages` from the next document by descending doc_id; the last is followed by the first.

    `docs` holds doc_id, text and passages. Documents are dealt into ranges
    of doc_id. The largest document of each range is also sent to the range
    above it, where it follows the smallest.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = F.array(*(F.lit(i / partitions) for i in range(1, partitions)), F.lit(1.0))
    bounds = docs.agg(F.percentile_approx("doc_id", points, 100 * partitions).alias("edges"), F.max("doc_id").alias("last")).first()
    edges = F.array(*(F.lit(e).cast("long") for e in sorted(set(bounds.edges or []) - {bounds.last})))
    own = F.size(F.filter(edges, lambda e: e < F.col("doc_id")))
    places = F.filter(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")),
        F.struct(F.when(F.col("doc_id") == F.lit(bounds.last), 0).when(F.array_contains(edges, F.col("doc_id")), own + 1).alias("range"), F.lit(True).alias("guest")),
    ), lambda p: p.range.isNotNull())
    order = Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("doc_id"))
    return (
        docs.withColumn("place", F.explode(places)).select("*", "place.*").drop("place")
        .withColumns({"next_text": F.lead("text").over(order), "next_passages": F.lead("passages").over(order)})
        .where("not guest").drop("guest")
    )


def _cells(rows: DataFrame, keys: list[str], slots: Column, attempt: int) -> DataFrame:
    """Add digests (column `digest`) to their cells; cells in which everything cancels are left out."""
    tables = F.explode(F.array(*(F.lit(t) for t in range(TABLES))))
    return _summed(
        rows.withColumns({"slots": slots, "check": F.xxhash64(F.lit(-1), "digest"), "table": tables})
        .withColumn("slot", F.pmod(F.xxhash64("table", F.lit(attempt), "digest"), "slots")), keys)


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return (
        cells.groupBy(*keys, "slots", "table", "slot").agg(F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
        .where("digest <> 0 or check <> 0")
    )


def peel(cells: DataFrame, keys: list[str], attempt: int, rounds: int = 4) -> DataFrame:
    """Read off single digests table by table; they end up in table -1, anything else is still tangled.

    A digest has one cell in every table, so working on one table at a time
    takes it out exactly once.
    """
    for table in list(range(TABLES)) * rounds:
        single = (F.col("table") == table) & (F.xxhash64(F.lit(-1), "digest") == F.col("check"))
        others = [t for t in range(TABLES) if t != table]
        read_off = F.array(
            F.struct(F.lit(-1).alias("table"), F.col("digest").alias("slot")),
            *(F.struct(F.lit(t).alias("table"), F.pmod(F.xxhash64(F.lit(t), F.lit(attempt), "digest"), "slots").alias("slot")) for t in others))
        kept = F.array(F.struct("table", "slot"))
        cells = _summed(
            cells.withColumn("to", F.explode(F.when(single, read_off).otherwise(kept)))
            .select(*keys, "slots", "to.table", "to.slot", "digest", "check"), keys)
    return cells


def compare_versions(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """How many passages differ between `old` and `new` (arrays of digests): `keys` plus n_different.

    If `pairs` is partitioned by one of `keys`, no step here shuffles.
    Adding the passages of both versions to the same cells subtracts their
    fingerprints, laid out in the tables of the larger one.
    Pairs that stay tangled are tried again with tables twice as large. Pairs
    without differences are left out.
    """
    done, attempt = None, 0
    while True:
        digests = pairs.select(*keys, F.greatest(F.size("old"), F.size("new")).alias("n"), F.explode(F.concat("old", "new")).alias("digest"))
        slots = table_slots(F.col("n")) * 2**attempt
        peeled = peel(_cells(digests, keys, slots, attempt), keys, attempt)
        result = settled(peeled.groupBy(*keys).agg(
            F.count_if(F.col("table") == -1).alias("n_different"), F.count_if(F.col("table") >= 0).alias("tangled")))
        clear = result.where("tangled = 0").drop("tangled")
        done = clear if done is None else done.union(clear)
        tangled = result.where("tangled > 0").select(*keys)
        if tangled.isEmpty():
            return done
        pairs, attempt = pairs.join(tangled, keys, "left_semi"), attempt + 1


def likeness(n_old: Column, n_new: Column, n_different: Column) -> Column:
    """Share of passages that two versions have in common, 1 for two texts without passages."""
    total, apart = n_old + n_new, F.coalesce(n_different, F.lit(0))
    return F.when(total == 0, F.lit(1.0)).otherwise((total - apart) / (total + apart))


def fingerprint_texts(versions: DataFrame, keys: list[str]) -> DataFrame:
    """`keys` and `fingerprint` for versions with passages (column `passages`); `keys` tell all rows apart.

    The text is base 64 of 20 bytes for each filled cell: its place (table and
    slot), the digests and their checks. The first 4 bytes are the slots per table.
    """
    digests = versions.select(*keys, table_slots(F.size("passages")).alias("n"), F.explode("passages").alias("digest"))
    place = (F.col("table") * F.col("slots") + F.col("slot")).alias("place")
    cells = _cells(digests, keys, F.col("n"), 0).select(*keys, "slots", F.struct(place, "digest", "check").alias("cell"))
    filled = cells.groupBy(*keys).agg(F.max("slots").alias("slots"), F.array_sort(F.collect_list("cell")).alias("cells"))
    written = F.transform("cells", lambda c: F.concat(_hex(c.place, 8), _hex(c.digest, 16), _hex(c.check, 16)))
    return filled.select(*keys, F.base64(F.unhex(F.concat(_hex(F.col("slots"), 8), F.array_join(written, "")))).alias("fingerprint"))


def no_passages() -> Column:
    """The fingerprint of a text without passages."""
    return F.base64(F.unhex(_hex(table_slots(F.lit(0)), 8)))


def _hex(number: Column, digits: int) -> Column:
    return F.lpad(F.hex(number), digits, "0")


def read_fingerprints(prints: DataFrame, keys: list[str]) -> DataFrame:
    """`keys` and `passages`: the digests read off each fingerprint; null if some stay tangled."""
    digits = F.hex(F.unbase64("fingerprint"))

    def number(start: Column, length: int) -> Column:
        return F.conv(F.substring("digits", start, F.lit(length)), 16, -10).cast("long")

    starts = F.filter(F.sequence(F.lit(9), F.length("digits") + 1, F.lit(40)), lambda i: i < F.length("digits"))
    cells = prints.withColumn("digits", digits).select(*keys, number(F.lit(1), 8).alias("slots"), F.explode(F.transform(
        starts, lambda i: F.struct(number(i, 8).alias("place"), number(i + 8, 16).alias("digest"), number(i + 24, 16).alias("check")))).alias("c"))
    placed = cells.select(*keys, "slots", F.floor(F.col("c.place") / F.col("slots")).cast("int").alias("table"), (F.col("c.place") % F.col("slots")).alias("slot"), "c.digest", "c.check")
    read = peel(placed, keys, 0).groupBy(*keys).agg(F.count_if(F.col("table") >= 0).alias("tangled"), F.collect_list("digest").alias("passages"))
    filled = prints.select(*keys).join(read, keys, "left")
    return filled.select(*keys, F.when(F.col("tangled").isNull(), F.array().cast("array<bigint>")).when(F.col("tangled") == 0, F.col("passages")).alias("passages"))
