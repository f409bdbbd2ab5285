"""Raw input tables, stored as Parquet files named after the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "listing_pages",
    "registry_files",
    "registry_rows",
    "ledger_members",
    "ledger_lines",
    "ledger_recalls",
    "api_calls",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table `name` from the folder `base_dir`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The raw tables of one data folder, read lazily on access."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
