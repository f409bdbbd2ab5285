"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words. Within a source, each document
is expected to appear target / size times; these expectations are summed up
along the documents, one random offset is added, and a document is taken once
for every whole number its stretch of the sum crosses. The sample then
follows the target closely without any per-document randomness.

Documents that hold a noticeable part of their source come first, largest
first, and each one's expectation is what is left of the target over what is
left of the source. All others then share what remains, at one rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import WORD_PATTERN, rank_within, settled

ROWS_PER_SLICE = 500
LARGE = 1000  # a document is large if it holds more than this fraction of its source; a source has fewer such documents


def source_targets(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, n_docs, target), one row per source.

    Sources in code-point order, null last, take the `weights` in turn and
    split `share` times all words by weight. No source gets more than `most`
    times its own words; what it would have got beyond that is split among
    the others by weight. That makes each target the smaller of the source's
    limit and weight x level, with one level for all.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1)
    everything, by_limit = Window.partitionBy(), Window.orderBy("limit_per_weight", F.asc_nulls_last("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        (F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most_words").over(before), F.lit(0.0)))
        / F.sum("weight").over(onwards)
    )
    return (
        sources.withColumn("weight", weight)
        .withColumn("most_words", F.lit(float(most)) * F.col("source_size"))
        .withColumn("limit_per_weight", F.col("most_words") / F.col("weight"))
        .withColumn("level_here", level)
        .withColumn("target", F.least("most_words", F.col("weight") * F.max("level_here").over(everything)))
        .select("source", "source_size", "n_docs", "target")
    )


def _large_documents(large: DataFrame, offset: Column, most: float) -> DataFrame:
    """Per source: copies of its large documents by rank, then the rate and the offset for all others."""
    def limited(target: Column, size: Column) -> Column:
        return F.when(size > 0, F.least(F.lit(float(most)), F.greatest(F.lit(0.0), target / size))).otherwise(F.lit(0.0))

    def take(left: Column, size: Column) -> Column:
        reached = left.offset + limited(left.target, left.size)
        copies = F.floor(reached)
        return F.struct(
            (left.target - copies * size).alias("target"), (left.size - size).alias("size"), (reached - copies).alias("offset"),
            F.concat(left.copies, F.array(copies)).alias("copies"))

    sizes = F.transform(F.array_sort(F.collect_list(F.when(F.col("large"), F.struct("rank", "size")))), lambda x: x.size.cast("double"))
    sources = large.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").cast("double").alias("whole"), sizes.alias("sizes"))
    start = F.struct(F.col("target").alias("target"), F.col("whole").alias("size"), offset.alias("offset"), F.array().cast("array<bigint>").alias("copies"))
    left = sources.select(F.col("source").alias("of"), F.aggregate("sizes", start, take).alias("left"))
    return left.select("of", "left.copies", "left.offset", limited(F.col("left.target"), F.col("left.size")).alias("rate"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes every document: doc_id, source, size, source_size, target, copies.

    A document's size is its number of words (none for a null or empty text).
    Documents are taken whole, at most `most` times, rounded up. Each source's
    random offset comes from a hash of its name, so reruns give the same mix.
    Repeated rows are documents of their own; rows without source form one
    source. Other columns are not used.
    """
    sized = settled(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "target_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    marked = joined.withColumn("large", F.col("size") * LARGE > F.col("source_size"))
    slices = F.when(F.col("large"), 1).otherwise(F.floor(F.col("n_docs") / ROWS_PER_SLICE) + 1)
    ranked = settled(rank_within(marked, ["source", "large"], slices, [-F.col("size"), F.xxhash64("doc_id"), "doc_id"]))
    offset = F.pmod(F.xxhash64("source"), F.lit(1_000_003)) / 1_000_003
    # One row without large documents stands for the sources that have none.
    rates = _large_documents(ranked.where("large or rank = 0"), offset, most)
    reached = F.col("rate") * F.col("rank") + F.col("offset")
    crossed = F.least(F.floor(reached + F.col("rate")) - F.floor(reached), F.ceil("rate"))
    copies = F.when(F.col("large"), F.get("copies", F.col("rank").cast("int"))).otherwise(crossed)
    return ranked.join(rates, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies"))
