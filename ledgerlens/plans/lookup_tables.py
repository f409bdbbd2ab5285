"""Tables that answer lookups by tax id from a single bucket.

The lookup jobs in `plans.api` derive their answer from the raw ledger. A
service that is asked all day publishes the star schema once per load
instead, bucketed by tax id: a lookup then opens the files of one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import search
from ledgerlens.operators.star import OPERATOR_COLUMNS, with_operator_attributes
from ledgerlens.plans.model import LedgerModel
from ledgerlens.session import fresh_dir

OPERATORS = "operators_by_tax_id"
EXPENSES = "expenses_by_tax_id"

# Tasks among which the lines of one bucket are spread while writing: one operator may hold a third of all lines.
WRITERS_PER_BUCKET = 4


def publish_lookup_tables(model: LedgerModel, database: str, location: str, buckets: int = 64) -> None:
    """Write operators and expense lines to `database`, both bucketed by tax id.

    The database is created at `location`, a shared folder, if the catalog
    doesn't have it. Tables of an earlier run in it are replaced; give each
    load its own database if readers must not be disturbed. Choose `buckets`
    so that a usual bucket holds a few hundred MB.
    """
    spark = model.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")

    def save(df: DataFrame, name: str, *order: str) -> None:
        df.write.mode("overwrite").format("parquet").bucketBy(buckets, "cnpj").sortBy("cnpj", *order).saveAsTable(f"`{database}`.{name}")

    # The same hash as for the buckets, so that each task writes few of them.
    bucket = F.pmod(F.hash("cnpj"), F.lit(buckets))
    expenses = with_operator_attributes(model.expenses, model.operator_attributes, "cnpj")
    writer = F.pmod(F.xxhash64("expense_id"), F.lit(WRITERS_PER_BUCKET))
    save(expenses.repartition(bucket, writer), EXPENSES, "member_id", "line_no")
    ids = spark.table(f"`{database}`.{EXPENSES}").select("operator_id").distinct()
    operators = with_operator_attributes(ids, model.operator_attributes, *OPERATOR_COLUMNS[1:])
    save(operators.repartition(bucket), OPERATORS, "operator_id")


def operator_detail(spark: SparkSession, database: str, cnpj: str) -> DataFrame:
    """Operators with the tax id `cnpj`, from published tables."""
    return search.operator_detail(spark.table(f"`{database}`.{OPERATORS}"), cnpj)


def expense_history(spark: SparkSession, database: str, cnpj: str) -> DataFrame:
    """Expense lines of the operators with the tax id `cnpj`, newest first, from published tables."""
    return search.newest_first(spark.table(f"`{database}`.{EXPENSES}").where(F.col("cnpj") == F.lit(cnpj)))


def published_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lookup tables of one data folder and list what they answer.

    One row per tax id: its operators, expense lines and newest year. Both
    tables share their buckets, so counting and joining them by tax id
    moves no lines between tasks.
    """
    location = fresh_dir(spark, "lookups")
    database = "lookups_" + location.rsplit("/", 1)[-1]
    publish_lookup_tables(LedgerModel(spark, data_dir), database, location)
    operators = spark.table(f"`{database}`.{OPERATORS}").groupBy("cnpj").agg(F.count(F.lit(1)).alias("operators"))
    lines = spark.table(f"`{database}`.{EXPENSES}").groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("lines"), F.max("year").alias("newest_year")
    )
    return operators.join(lines, "cnpj").select("cnpj", "operators", "lines", "newest_year")
