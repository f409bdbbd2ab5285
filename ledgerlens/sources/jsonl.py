"""JSON-lines export: one object per row, every key present, nulls written as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, keeping null fields, replacing earlier output."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON lines with a declared schema."""
    return spark.read.schema(schema).json(path)
