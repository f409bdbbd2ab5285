"""Export jobs: the report as delimited text and the operator dimension as JSON lines.

Each job writes below the session's shared folder and returns the rows
read back from what it wrote, so the round trip itself is what is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.operators.report import REPORT_COLUMNS, REPORT_HEADERS, fact_sheet_histories
from ledgerlens.operators.star import operators_from_ids
from ledgerlens.plans import star
from ledgerlens.plans.model import LedgerModel
from ledgerlens.session import fresh_dir
from ledgerlens.sources.delimited import read_delimited, write_delimited
from ledgerlens.sources.jsonl import read_json_records, write_json_records

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("legal_name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("total", T.DecimalType(28, 2)),
        T.StructField("quarterly_mean", T.DecimalType(28, 2)),
        T.StructField("quarterly_stddev", T.DoubleType()),
    ]
)

OPERATORS_SCHEMA = T.StructType(
    [
        T.StructField("operator_id", T.IntegerType()),
        T.StructField("cnpj", T.StringType()),
        T.StructField("legal_name", T.StringType()),
        T.StructField("modality", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write the report as ';' UTF-8 text with a byte-order mark and read it back."""
    write_delimited(report.select(*REPORT_COLUMNS), path, REPORT_HEADERS)
    return read_delimited(report.sparkSession, path, REPORT_SCHEMA)


def export_operators(operators: DataFrame, path: str) -> DataFrame:
    """Write the operator dimension as JSON lines and read it back."""
    write_json_records(operators, path)
    return read_json_records(operators.sparkSession, path, OPERATORS_SCHEMA)


def operator_fact_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operator's detail page, prepared ahead: attributes, total and expense history in Brazilian format.

    The sheets are written as JSON lines below the shared folder, nulls kept,
    and returned as read back.
    """
    model = LedgerModel(spark, data_dir)
    histories = fact_sheet_histories(model.expenses)
    operators = operators_from_ids(histories.select("operator_id"), model.registry)
    sheets = operators.join(histories, "operator_id").select(*OPERATORS_SCHEMA.names, "total_text", "history")
    path = fresh_dir(spark, "exports") + "/fact_sheets"
    write_json_records(sheets, path)
    return read_json_records(spark, path, sheets.schema)


def export_report_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator report written as delimited text below the shared folder, as read back."""
    return export_report(star.operator_report(spark, data_dir), fresh_dir(spark, "exports") + "/report")


def export_operators_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator dimension written as JSON lines below the shared folder, as read back."""
    return export_operators(star.build_operators(spark, data_dir), fresh_dir(spark, "exports") + "/operators")
