"""Removal of lines that repeat across documents, decided from line hashes alone.

Every line is reduced to a 128-bit hash of its key. Hashes are shuffled to
their own partitions and sorted there by document, last document first; the
first holders of each hash stream by, and only those are kept:
they tell whether the line is repeated and which document keeps it. Each
sorted run is cut to its first holders before the shuffle too, so a line that
every document carries sends a few rows per task. What returns to a document
is a bitmap of its lines, stored by 64-line words and only where lines go;
texts are not part of any of this.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import ASCII_SPACE, ascii_lower, settled, unused_name


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_length: int = 20) -> DataFrame:
    """(h1, h2, doc_id, version, position) of every line whose key has at least `min_length` code points.

    A line's key is the line without ASCII white space at its ends and with
    A-Z lower-cased. `version` is a hash of the whole text: rows that repeat a
    doc_id with another text keep their lines apart. Rows without doc_id or
    text have no hashes.
    """
    key = ascii_lower(F.btrim("line", F.lit(ASCII_SPACE)))
    return (
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("position", "line"))
        .where(F.char_length("line") >= min_length)
        .select("doc_id", "version", "position", key.alias("key"))
        .where(F.char_length("key") >= min_length)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "version", "position")
    )


def repeated_lines(hashes: DataFrame, min_documents: int = 3) -> DataFrame:
    """(h1, h2, keeper) of hashes that at least `min_documents` documents hold; `keeper` is the largest doc_id."""
    by_document = Window.partitionBy("h1", "h2").orderBy(F.desc("doc_id"))
    first_holders = hashes.withColumn("holder", F.dense_rank().over(by_document)).where(F.col("holder") <= min_documents)
    return (
        first_holders.groupBy("h1", "h2")
        .agg(F.max("holder").alias("holders"), F.max("doc_id").alias("keeper"))
        .where(F.col("holders") >= min_documents)
        .select("h1", "h2", "keeper")
    )


def drop_bitmaps(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """(doc_id, version, dropped): for documents that lose lines, which ones.

    `dropped` maps a word number to 64 bits, one per line; words without
    dropped lines are left out.
    """
    hashes = settled(line_hashes(docs, min_length))
    gone = hashes.join(repeated_lines(hashes, min_documents), ["h1", "h2"]).where("doc_id < keeper")
    bit = F.expr("shiftleft(1L, position % 64)")
    words = gone.groupBy("doc_id", "version", F.expr("position div 64").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id", "version").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_length: int = 20, min_documents: int = 3) -> DataFrame:
    """`docs` with repeated lines removed from `text`, plus n_lines (before) and n_dropped.

    A line found in at least `min_documents` documents stays only in the
    largest doc_id that holds it, there in all its places; lines with shorter
    keys always stay. The other lines keep their order and are joined by line
    feeds. Null and empty texts have one empty line; a null text becomes
    empty. Rows without doc_id stay whole. Other columns pass through; columns
    named n_lines or n_dropped are replaced.
    """
    dropped = unused_name(docs, "dropped")
    bitmaps = drop_bitmaps(docs, min_length, min_documents).select(F.struct("doc_id", "version", "dropped").alias(dropped))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*columns).join(
        bitmaps, (F.col("doc_id") == F.col(f"{dropped}.doc_id")) & (F.xxhash64("text") == F.col(f"{dropped}.version")), "left")
    bitmap = F.col(f"{dropped}.dropped")
    stays = F.filter(
        _lines(F.col("text")),
        lambda _, i: F.getbit(F.coalesce(F.try_element_at(bitmap, F.expr("1L") * F.floor(i / 64)), F.lit(0).cast("long")), i % 64) == 0)
    n_dropped = F.coalesce(F.aggregate(F.map_values(bitmap), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits)), F.lit(0).cast("long"))
    text = F.when(bitmap.isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(stays, "\n"))
    return marked.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in columns),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))
