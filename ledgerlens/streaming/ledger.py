"""Continuous consolidation of published ledger members, with restatements.

Input is a stream of member deliveries: one row per ledger line carrying
its member's metadata (member_id, archive_path, member_name, header,
readable, published_at), and one row with null line fields for a member
that has no lines. Members arrive in publication order.

Storage, all below `out_dir`:
- versions/batch_id=N: metadata of the members that arrived in batch N;
- rows/batch_id=N/year=Y/quarter=Q: consolidated lines of those members (consolidation rules);
- rejects/batch_id=N: members of batch N that contribute nothing, with the reason;
- touched/batch_id=N and totals/batch_id=N: periods touched by batch N and
  their recomputed per-operator totals.

The consolidated table is `rows` restricted to the current version of
every (archive_path, member_name): a later version withdraws the rows of
the earlier ones, whether or not it contributes rows itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.periods import archive_period
from ledgerlens.operators import consolidation, members
from ledgerlens.plans.staging import read_or_none

# Lines that one task compares and sorts, however many a delivery or one of its files holds.
LINES_PER_TASK = 100_000

MEMBER_FIELDS = [
    T.StructField("member_id", T.LongType()),
    T.StructField("archive_path", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("readable", T.BooleanType()),
    T.StructField("published_at", T.TimestampType()),
]
LINE_FIELDS = [
    T.StructField("line_no", T.IntegerType()),
    T.StructField("data", T.StringType()),
    T.StructField("reg_ans", T.StringType()),
    T.StructField("cd_conta_contabil", T.StringType()),
    T.StructField("descricao", T.StringType()),
    T.StructField("vl_saldo_inicial", T.StringType()),
    T.StructField("vl_saldo_final", T.StringType()),
    T.StructField("extra_fields", T.StringType()),
]
DELIVERY_SCHEMA = T.StructType(MEMBER_FIELDS + LINE_FIELDS)
MEMBER_COLUMNS = [f.name for f in MEMBER_FIELDS]
LINE_COLUMNS = ["member_id"] + [f.name for f in LINE_FIELDS]


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def batch_limit(files: int | None) -> dict[str, int]:
    """The reader option for at most so many files per batch; None is no limit."""
    return {} if files is None else {"maxFilesPerTrigger": files}


def current_versions(versions: DataFrame) -> DataFrame:
    """member_id of the latest version of every (archive_path, member_name) seen."""
    latest = Window.partitionBy("archive_path", "member_name").orderBy(
        F.col("published_at").desc(), F.col("member_id").desc()
    )
    return versions.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1).select("member_id")


class LedgerStream:
    """foreachBatch handler and readers for the continuous ledger consolidation."""

    def __init__(self, spark: SparkSession, out_dir: str, maintain_totals: bool = False):
        self.spark = spark
        self.out_dir = out_dir
        self.maintain_totals = maintain_totals

    def table(self, name: str) -> DataFrame | None:
        return read_or_none(self.spark, f"{self.out_dir}/{name}")

    def versions(self, before_batch: int | None = None) -> DataFrame | None:
        seen = self.table("versions")
        if seen is not None and before_batch is not None:
            seen = seen.where(F.col("batch_id") < before_batch)
        return None if seen is None else seen.select(*MEMBER_COLUMNS).dropDuplicates(["member_id"])

    def consolidated(self) -> DataFrame:
        """Rows of the current member versions: the consolidated table as of the last batch."""
        rows, seen = self.table("rows"), self.versions()
        if rows is None or seen is None:
            return self.spark.createDataFrame([], consolidation_schema())
        return rows.join(current_versions(seen), "member_id", "left_semi").select(*consolidation.CONSOLIDATED_COLUMNS)

    def operator_quarter_totals(self) -> DataFrame:
        """Per (operator, year, quarter): the totals of the latest batch that touched the period."""
        touched, totals = self.table("touched"), self.table("totals")
        if touched is None or totals is None:
            return self.spark.createDataFrame([], "operator_id int, year int, quarter int, lines bigint, total decimal(28,2)")
        last = touched.groupBy("year", "quarter").agg(F.max("batch_id").alias("batch_id"))
        return totals.join(last, ["year", "quarter", "batch_id"], "left_semi").select(
            "operator_id", "year", "quarter", "lines", "total"
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # All lines of a member carry the same metadata. Whole rows are compared and written before members are told
        # apart by number: in one query, Spark would leave out the first step and sort all lines for the second.
        arrived = _batch_path(f"{self.out_dir}/versions", batch_id)
        batch.select(*MEMBER_COLUMNS).distinct().write.mode("overwrite").parquet(arrived)
        batch_members = self.spark.read.schema(T.StructType(MEMBER_FIELDS)).parquet(arrived).dropDuplicates(["member_id"])
        batch_lines = batch.where(F.col("line_no").isNotNull()).select(*LINE_COLUMNS)
        earlier = self.versions(before_batch=batch_id)
        known = batch_members if earlier is None else batch_members.unionByName(earlier).dropDuplicates(["member_id"])
        # Status and supersession are judged against every version seen so far;
        # only this batch's members have lines here, so only they yield rows.
        rows = consolidation.consolidate(known, batch_lines, tasks=batch.count() // LINES_PER_TASK + 1)
        rejects = members.ingest_rejects(known).join(batch_members.select("member_id"), "member_id", "left_semi")
        # Partitioned by period inside the batch folder, so rebuilding the periods a
        # batch touches reads only those periods' files.
        rows.write.mode("overwrite").partitionBy("year", "quarter").parquet(_batch_path(f"{self.out_dir}/rows", batch_id))
        rejects.write.mode("overwrite").parquet(_batch_path(f"{self.out_dir}/rejects", batch_id))
        if self.maintain_totals:
            self._update_totals(batch_members, batch_id)

    def _update_totals(self, batch_members: DataFrame, batch_id: int) -> None:
        period = archive_period(F.col("archive_path"))
        touched = batch_members.select(period["year"].alias("year"), period["quarter"].alias("quarter")).distinct()
        periods = [(r.year, r.quarter) for r in touched.collect()]
        in_touched = F.lit(False)
        for year, quarter in periods:
            in_touched = in_touched | ((F.col("year") == year) & (F.col("quarter") == quarter))
        # Literal period filters prune the partitioned rows store; a batch touches a handful of periods.
        current = self.consolidated().where(in_touched)
        totals = (
            current.where(F.col("operator_id").isNotNull())
            .groupBy("operator_id", "year", "quarter")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total"),
            )
        )
        touched.write.mode("overwrite").parquet(_batch_path(f"{self.out_dir}/touched", batch_id))
        totals.write.mode("overwrite").parquet(_batch_path(f"{self.out_dir}/totals", batch_id))


def consolidation_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("member_id", T.LongType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("cnpj", T.StringType()),
            T.StructField("legal_name", T.StringType()),
            T.StructField("period_label", T.StringType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("quarter", T.IntegerType()),
            T.StructField("amount", T.DecimalType(18, 2)),
            T.StructField("operator_id", T.IntegerType()),
        ]
    )


def run_ledger_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                      maintain_totals: bool = False, files_per_batch: int | None = 1) -> LedgerStream:
    """Consolidate every delivery file under `source_dir` not yet processed, then stop.

    Progress is kept in `checkpoint_dir`; running again after a stop resumes
    with the next unprocessed file. With `files_per_batch` None, all files
    that are there make one batch, as for a delivery of several files.
    """
    handler = LedgerStream(spark, out_dir, maintain_totals)
    deliveries = spark.readStream.schema(DELIVERY_SCHEMA).options(**batch_limit(files_per_batch)).parquet(source_dir)
    query = (
        deliveries.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler
