"""The main run from delivered files: ledger archives and registry files in, the operator expense report out.

Archives and files are read once; what is kept of them is written first, and
all tables and lists of problems are made from that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import delivered
from ledgerlens.operators.enrichment import enrich
from ledgerlens.operators.report import operator_report
from ledgerlens.plans.staging import PeriodTable
from ledgerlens.sources.archives import LEDGER_COLUMNS, scan_delivered

LINE_SCHEMA = (
    "archive_path string, member_name string, line_no int, cnpj string, legal_name string, period_label string, "
    "year int, quarter int, amount decimal(18,2), operator_id int"
)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def consolidate_archives(spark: SparkSession, archives: str, out_dir: str) -> DataFrame:
    """Claim-expense lines of all ledger archives below `archives`.

    Writes below `out_dir` the consolidated lines by period, replacing the
    periods of these archives as a whole, and `without_lines/`: archives and
    members that gave no lines, with the reason.
    """
    records = _written(delivered.expense_records(scan_delivered(spark, archives, LEDGER_COLUMNS, plain=False)), f"{out_dir}/ledger_records")
    _written(delivered.members_without_lines(records), f"{out_dir}/without_lines")
    table = PeriodTable(spark, f"{out_dir}/consolidated")
    table.replace(records.where("kept").drop("kept", "problem"), records.select("year", "quarter"))
    lines, empty = table.read(), spark.createDataFrame([], LINE_SCHEMA)
    return empty if lines is None else lines.select(*empty.columns)


def _registry_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    scanned = scan_delivered(spark, files, delivered.REGISTRY_FILE_COLUMNS, firstCsvOnly=True)
    records = _written(delivered.registry_records(scanned), f"{out_dir}/registry_records")
    _written(delivered.unusable_registry_files(records), f"{out_dir}/unusable_registry_files")
    return records


def prepare_registry_files(spark: SparkSession, files: str, out_dir: str) -> DataFrame:
    """The clean operator rows of every registry file below `files`, each in a folder named after its id.

    Writes below `out_dir` the rows (`registry/`) and `unusable_registry_files/`,
    which lists files without a key column with their header.
    """
    return _written(delivered.registry_snapshots(_registry_files(spark, files, out_dir)), f"{out_dir}/registry")


def report_delivered(spark: SparkSession, archives: str, files: str, out_dir: str) -> DataFrame:
    """The operator expense report from ledger archives and registry files; largest total first.

    Fails before anything is consolidated if the newest registry file has no
    key column or no rows. Every step's table is written below `out_dir`; a
    rerun replaces them. An operator's lines are told apart by the place
    they have in their archives.
    """
    registry = _written(delivered.chosen_registry(_registry_files(spark, files, out_dir)), f"{out_dir}/chosen_registry")
    lines = consolidate_archives(spark, archives, out_dir).withColumn("member_id", F.concat_ws("/", "archive_path", "member_name"))
    enriched = _written(enrich(lines, registry), f"{out_dir}/enriched")
    report = _written(operator_report(enriched), f"{out_dir}/report")
    return report.orderBy(F.col("total").desc(), "legal_name", "state", "cnpj")
