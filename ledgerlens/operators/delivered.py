"""Expense lines and registry rows from delivered files alone, each bound by its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import parse_br_amount
from ledgerlens.functions.keys import leading_int, placeholder_name
from ledgerlens.functions.periods import archive_period
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.consolidation import expense_filter
from ledgerlens.operators.members import REQUIRED_COLUMNS
from ledgerlens.operators.registry import KEY_ALIASES, REGISTRY_COLUMNS, RegistryError, reduce_snapshot
from ledgerlens.sources.archives import LEDGER_COLUMNS, has_column

# The registry columns that are kept, and the headers that may hold them.
REGISTRY_FILE_COLUMNS = {
    "reg_key": list(KEY_ALIASES), "cnpj": ["CNPJ"], "razao_social": ["RAZAO_SOCIAL"], "modalidade": ["MODALIDADE"], "uf": ["UF"],
}


def expense_records(records: DataFrame) -> DataFrame:
    """Headers, problems and claim-expense lines among the records of ledger archives.

    `kept` tells the expense lines; only they have values.
    """
    required = F.lit(True)
    for name in REQUIRED_COLUMNS:
        required = required & has_column(LEDGER_COLUMNS, name.lower())
    account, described = strip_ws(F.col("cd_conta_contabil")), has_column(LEDGER_COLUMNS, "descricao")
    kept = F.coalesce((F.col("line_no") > 1) & required & expense_filter(account, F.col("descricao"), described), F.lit(False))
    problem = F.coalesce("problem", F.when(~required, F.lit("missing column")))
    operator_id = leading_int(F.col("reg_ans"))
    period = archive_period(F.col("archive_path"))
    return records.withColumn("kept", kept).where("kept or line_no = 1 or problem is not null").select(
        "archive_path", "member_name", "line_no", F.lit("N/D").alias("cnpj"), placeholder_name(operator_id).alias("legal_name"),
        *(period[c].alias(c) for c in ("period_label", "year", "quarter")),
        parse_br_amount(F.col("vl_saldo_final")).alias("amount"), operator_id.alias("operator_id"), "kept", problem.alias("problem"))


def members_without_lines(records: DataFrame) -> DataFrame:
    """(archive_path, member_name, reason) of archives and members that gave no expense lines."""
    found = records.groupBy("archive_path", "member_name").agg(F.max("kept").alias("any"), F.max("problem").alias("problem"))
    return found.where(~F.col("any")).select("archive_path", "member_name", F.coalesce("problem", F.lit("no expense lines")).alias("reason"))


def registry_records(records: DataFrame) -> DataFrame:
    """The records of delivered registry files, with the file's id (its folder) and name."""
    folder, name = (F.substring_index("archive_path", "/", k) for k in (1, -1))
    return records.select(folder.try_cast("bigint").alias("file_id"), name.alias("file_name"), "line_no", "present", *REGISTRY_FILE_COLUMNS, "header", "problem")


def registry_snapshots(records: DataFrame) -> DataFrame:
    """One clean row per (file_id, operator_id); files without a key column or lines give none."""
    keyed = records.where((F.col("line_no") > 1) & has_column(REGISTRY_FILE_COLUMNS, "reg_key"))
    return reduce_snapshot(keyed).select("file_id", *REGISTRY_COLUMNS)


def unusable_registry_files(records: DataFrame) -> DataFrame:
    """(file_id, file_name, reason, header) of registry files that can't be read or have no key column."""
    keyless = (F.col("line_no") == 1) & ~has_column(REGISTRY_FILE_COLUMNS, "reg_key")
    reason = F.coalesce("problem", F.when(keyless, F.lit("no key column")))
    return records.select("file_id", "file_name", reason.alias("reason"), "header").where("reason is not null")


def chosen_registry(records: DataFrame) -> DataFrame:
    """The registry as the newest file has it: the greatest '.csv' name, or the greatest '.zip' name if there is none.

    Fails if that file has no key column or no rows.
    """
    kinds = F.struct(F.lower("file_name").endswith(".csv").alias("plain"), "file_name", "file_id")
    newest = records.agg(F.max(kinds).alias("f")).select("f.*").first()
    if newest["file_id"] is None:
        raise RegistryError("no registry file was delivered")
    own = records.where(F.col("file_id") == newest["file_id"])
    unusable = unusable_registry_files(own).first()
    if unusable is not None:
        columns = f"; its columns are: {', '.join(unusable['header'])}" if unusable["header"] else ""
        raise RegistryError(f"registry file {newest['file_name']}: {unusable['reason']}{columns}")
    if own.where("line_no > 1").isEmpty():
        raise RegistryError(f"registry file {newest['file_name']} has no rows")
    return registry_snapshots(own).select(*REGISTRY_COLUMNS)
