"""Load the expense fact table from the exported expense file, which has no operator-number column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.keys import operator_id_from_name
from ledgerlens.plans.ledger import consolidate_expenses
from ledgerlens.plans.star import load_time
from ledgerlens.session import fresh_dir
from ledgerlens.sources.delimited import delimited_header, read_delimited, write_delimited

# Columns of the exported file, and the consolidated columns that they hold.
EXPORT_COLUMNS = {"CNPJ": "cnpj", "RazaoSocial": "legal_name", "Trimestre": "period_label", "Ano": "year", "ValorDespesas": "amount"}
NEEDED = ("RazaoSocial", "Trimestre", "Ano", "ValorDespesas")

# The fact table as declared; nothing else is ever written to it.
EXPORTED_EXPENSES = T.StructType([
    T.StructField("expense_id", T.LongType()), T.StructField("operator_id", T.IntegerType()), T.StructField("period_label", T.StringType()),
    T.StructField("year", T.IntegerType()), T.StructField("amount", T.DecimalType(18, 2)), T.StructField("loaded_at", T.TimestampType()),
])


def write_expense_export(consolidated: DataFrame, path: str) -> None:
    """Write consolidated lines as the exported expense file, in as many parts as there are tasks."""
    write_delimited(consolidated.select(*EXPORT_COLUMNS.values()), path, tuple(EXPORT_COLUMNS))


def expenses_from_export(spark: SparkSession, path: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The facts in the exported file at `path`, read by column name; lines without an operator number have a null one.

    Ids number the lines by their place in the file's parts, which a repeated
    task reads in the same order, so equal lines keep different ids.
    """
    header = delimited_header(spark, path)
    missing = [c for c in NEEDED if c not in header]
    if missing:
        raise ValueError(f"the expense file has no column {', '.join(missing)}; its columns are: {', '.join(header)}")
    texts = read_delimited(spark, path, T.StructType([T.StructField(c, T.StringType()) for c in header]))
    return texts.select(
        F.monotonically_increasing_id().alias("expense_id"), operator_id_from_name(F.col("RazaoSocial")).alias("operator_id"),
        F.col("Trimestre").alias("period_label"), F.col("Ano").try_cast("int").alias("year"), F.col("ValorDespesas").try_cast("decimal(18,2)").alias("amount"),
        F.lit(loaded_at or load_time()).cast("timestamp").alias("loaded_at")).to(EXPORTED_EXPENSES)


def load_export(spark: SparkSession, path: str, out_dir: str, loaded_at: dt.datetime | None = None) -> dict[str, int]:
    """Load the exported file into the fact table at `out_dir`; return the lines loaded and those dropped for lack of an operator number."""
    counts = Observation("export")
    read = expenses_from_export(spark, path, loaded_at).observe(
        counts, F.count("operator_id").alias("loaded"), F.count_if(F.col("operator_id").isNull()).alias("dropped"))
    read.where("operator_id is not null").write.mode("overwrite").parquet(out_dir)
    return dict(counts.get)


def load_expenses_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the consolidated lines, load the file again, and return the fact table."""
    folder = fresh_dir(spark, "exported")
    write_expense_export(consolidate_expenses(spark, data_dir), f"{folder}/file")
    load_export(spark, f"{folder}/file", f"{folder}/expenses")
    return spark.read.schema(EXPORTED_EXPENSES).parquet(f"{folder}/expenses")
