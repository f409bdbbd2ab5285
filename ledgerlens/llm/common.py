"""Steps that several corpus operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# White space and letters as the corpus operators define them: ASCII only.
ASCII_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 500  # whole texts that a Python worker holds together


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's `spark.checkpoint.dir`; where none is set, a folder below the warehouse, which all executors share."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        context.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def hand_over_few_texts(spark: SparkSession) -> None:
    """From now on, give Python workers of this session at most `TEXTS_AT_ONCE` rows at a time.

    Spark's own 10,000 rows are meant for numbers. With whole texts, the
    executor and its worker would each hold several copies of tens of
    megabytes for every task. The session keeps the setting, since plans are
    made when a result is asked for; a smaller one stays.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
        spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)


def settled(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's checkpoint folder and go on from the written rows.

    Later steps neither repeat the work nor depend on executors that may be
    lost.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def measured(df: DataFrame) -> DataFrame:
    """Like `settled`, but as Parquet files, whose size the planner knows.

    A join then broadcasts these rows only if they are below the session's
    limit for that, and shuffles both sides otherwise.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/measured/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores added until no column of `df` is called so, whatever the case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character as it was."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def rank_within(df: DataFrame, group: list[str], slices: Column, order: list[str | Column], counted: DataFrame | None = None) -> DataFrame:
    """Number the rows of each group from 0 (column `rank`) without gathering a group in one task.

    Every group is dealt into `slices` slices by a hash of `order`; rows are
    numbered inside their slice and the sizes of earlier slices are added.
    The numbering is gapless and the same on every run; within a slice it
    follows `order`. Groups match by value, null included. Sizes are taken
    from `counted`, if given: the same rows in a table that is cheaper to read.
    """
    keys = [*group, "slice"]
    slice_of = F.pmod(F.xxhash64(*order), F.greatest(slices, F.lit(1)).cast("long"))
    dealt = df.withColumn("slice", slice_of)
    sizes = (dealt if counted is None else counted.withColumn("slice", slice_of)).groupBy(*keys).agg(F.count(F.lit(1)).alias("slice_rows"))
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *(F.col(k).alias(f"start_{k}") for k in keys), F.coalesce(F.sum("slice_rows").over(earlier), F.lit(0)).alias("slice_start")
    )
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    matches = [F.col(k).eqNullSafe(F.col(f"start_{k}")) for k in keys]
    return (
        dealt.withColumn("place", inside)
        .join(starts, matches)
        .withColumn("rank", F.col("slice_start") + F.col("place") - 1)
        .drop("slice", "place", "slice_start", *(f"start_{k}" for k in keys))
    )
