"""Continuous answers to operator-detail calls as they arrive.

Each micro-batch keeps the detail calls whose call_id was not seen in an
earlier batch (repeats inside the batch count once), matches them to the
operator dimension on the tax id exactly as typed, and writes the answers
and the seen call ids into its own batch partition. Late calls (an old
called_at) are answered like any other; nothing is dropped by a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.search import DETAIL_ROUTE
from ledgerlens.plans.staging import read_or_none
from ledgerlens.streaming.ledger import batch_limit

CALL_SCHEMA = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("called_at", T.TimestampType()),
        T.StructField("route", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("search", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("limit_n", T.IntegerType()),
    ]
)


class DetailLookups:
    """foreachBatch handler answering detail calls against a fixed operator table."""

    def __init__(self, spark: SparkSession, operators_path: str, out_dir: str):
        self.spark = spark
        self.operators_path = operators_path
        self.out_dir = out_dir

    def answers(self) -> DataFrame:
        done = read_or_none(self.spark, f"{self.out_dir}/answers")
        if done is None:
            return self.spark.createDataFrame(
                [], "call_id bigint, operator_id int, cnpj string, legal_name string, modality string, state string"
            )
        return done.drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        calls = batch.where(F.col("route") == DETAIL_ROUTE).select("call_id", "cnpj").dropDuplicates(["call_id"])
        seen = read_or_none(self.spark, f"{self.out_dir}/seen")
        if seen is not None:
            calls = calls.join(seen.where(F.col("batch_id") < batch_id).select("call_id"), "call_id", "left_anti")
        operators = self.spark.read.parquet(self.operators_path)
        answers = calls.join(operators, "cnpj").select(
            "call_id", "operator_id", "cnpj", "legal_name", "modality", "state"
        )
        calls.select("call_id").write.mode("overwrite").parquet(f"{self.out_dir}/seen/batch_id={batch_id}")
        answers.write.mode("overwrite").parquet(f"{self.out_dir}/answers/batch_id={batch_id}")


def run_detail_lookups(spark: SparkSession, calls_dir: str, operators_path: str, out_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = 1) -> DetailLookups:
    """Answer every call file under `calls_dir` not yet processed, then stop; resumable.

    With `files_per_batch` None, all files that are there make one batch.
    """
    handler = DetailLookups(spark, operators_path, out_dir)
    calls = spark.readStream.schema(CALL_SCHEMA).options(**batch_limit(files_per_batch)).parquet(calls_dir)
    query = (
        calls.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler
