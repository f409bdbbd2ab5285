"""Ledger jobs: consolidation of raw archive members and checks on the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import accounts, consolidation, filings, ledger_audit, members, revisions
from ledgerlens.plans.staging import PeriodTable
from ledgerlens.sources.tables import Tables

CONSOLIDATED_SCHEMA = (
    "member_id bigint, line_no int, cnpj string, legal_name string, period_label string, "
    "year int, quarter int, amount decimal(18,2), operator_id int"
)


def consolidate_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-expense lines of all quarters, with parsed amounts, periods and operator numbers."""
    t = Tables(spark, data_dir)
    return consolidation.consolidate(t.ledger_members, t.ledger_lines)


def consolidate_latest_quarters(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The default quarterly run: consolidated lines of the n latest periods with ledger data."""
    t = Tables(spark, data_dir)
    return consolidation.consolidate_latest(t.ledger_members, t.ledger_lines, n)


def nonzero_expense_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated lines without zero balances; negatives and unparsed amounts stay."""
    return consolidation.drop_zero_amounts(consolidate_expenses(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive members that contribute nothing, with the reason."""
    return members.ingest_rejects(Tables(spark, data_dir).ledger_members)


def member_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member with the year, quarter and label of its archive."""
    return members.member_periods(Tables(spark, data_dir).ledger_members)


def member_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header drift across members."""
    return members.member_header_audit(Tables(spark, data_dir).ledger_members)


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening and closing balances of every line as exact decimals."""
    return ledger_audit.parse_amounts(Tables(spark, data_dir).ledger_lines)


def extract_operator_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer operator number of every line."""
    return ledger_audit.extract_operator_ids(Tables(spark, data_dir).ledger_lines)


def duplicate_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines delivered more than once."""
    return ledger_audit.duplicate_ledger_lines(Tables(spark, data_dir).ledger_lines)


def amount_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparsable closing balances of kept lines, by raw text."""
    t = Tables(spark, data_dir)
    return ledger_audit.amount_parse_failures(t.ledger_members, t.ledger_lines)


def description_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group-4 lines the description rule keeps or drops, by description."""
    t = Tables(spark, data_dir)
    return ledger_audit.description_filter_audit(t.ledger_members, t.ledger_lines)


def ledger_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-period row counts of the consolidation."""
    t = Tables(spark, data_dir)
    return ledger_audit.ledger_quality_counts(t.ledger_members, t.ledger_lines)


def restatement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What republished members changed against the versions they replace."""
    t = Tables(spark, data_dir)
    return ledger_audit.restatement_changes(t.ledger_members, t.ledger_lines)


def leaf_account_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense totals of the most detailed accounts only, next to the overlapping totals."""
    t = Tables(spark, data_dir)
    return accounts.leaf_account_expenses(t.ledger_members, t.ledger_lines)


def quarter_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each operator spent within each quarter, by the balances of its most detailed accounts."""
    t = Tables(spark, data_dir)
    return accounts.quarter_movements(t.ledger_members, t.ledger_lines)


def expenses_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly totals of every account, with its parent and usual description."""
    t = Tables(spark, data_dir)
    return accounts.expenses_by_account(t.ledger_members, t.ledger_lines)


def unusual_amounts(spark: SparkSession, data_dir: str, min_lines: int = 8) -> DataFrame:
    """Lines far outside what their operator usually reports on the account."""
    t = Tables(spark, data_dir)
    return ledger_audit.unusual_amounts(t.ledger_members, t.ledger_lines, min_lines)


def expense_total_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total that an operator's quarter ever had, and when it held."""
    t = Tables(spark, data_dir)
    return revisions.expense_total_revisions(t.ledger_members, t.ledger_lines, t.ledger_recalls)


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered operators without ledger lines in a quarter."""
    t = Tables(spark, data_dir)
    return filings.missing_filings(t.ledger_members, t.ledger_lines, t.registry_files, t.registry_rows)


def account_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose balance differs from the sum of their direct sub-accounts."""
    t = Tables(spark, data_dir)
    return accounts.account_rollup_check(t.ledger_members, t.ledger_lines)


def write_consolidation(members_df: DataFrame, lines_df: DataFrame, out_dir: str, drop_zeros: bool = False) -> dict:
    """Consolidate and write the results a quarterly run keeps.

    - `consolidated/`: the lines (see `read_consolidated`); every period with
      members is replaced as a whole, also by nothing, and others stay;
    - `rejects/`: members that contribute nothing, with the reason.

    Returns the rows written, the lines whose amount could not be parsed,
    and (with `drop_zeros`) the zero lines removed. All are measured while
    writing, with observations, not by extra passes.
    """
    consolidated = consolidation.consolidate(members_df, lines_df)
    metrics = Observation("consolidation")
    observed = consolidated.observe(
        metrics,
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("unparsable_amounts"),
        F.count_if(F.col("amount") == 0).alias("zero_lines"),
    )
    kept = consolidation.drop_zero_amounts(observed) if drop_zeros else observed
    PeriodTable(members_df.sparkSession, f"{out_dir}/consolidated").replace(kept, members.member_periods(members_df))
    members.ingest_rejects(members_df).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    counts = dict(metrics.get)
    removed = counts["zero_lines"] if drop_zeros else 0
    return {
        "rows_written": counts["lines"] - removed,
        "unparsable_amounts": counts["unparsable_amounts"],
        "zero_lines_removed": removed,
    }


def read_consolidated(spark: SparkSession, out_dir: str) -> DataFrame:
    """The consolidated lines below `out_dir`, each period as its latest run left it."""
    stored = PeriodTable(spark, f"{out_dir}/consolidated").read()
    if stored is None:
        return spark.createDataFrame([], CONSOLIDATED_SCHEMA)
    return stored.select(*consolidation.CONSOLIDATED_COLUMNS)


def run_consolidation(spark: SparkSession, data_dir: str, out_dir: str, drop_zeros: bool = False) -> dict:
    """The consolidation job over every period of the raw tables in `data_dir`."""
    t = Tables(spark, data_dir)
    return write_consolidation(t.ledger_members, t.ledger_lines, out_dir, drop_zeros)


def run_latest_consolidation(spark: SparkSession, data_dir: str, out_dir: str, n: int = 3) -> dict:
    """The default quarterly run: consolidate and write only the n latest periods with ledger data.

    Rejects are reported for the members of those periods.
    """
    t = Tables(spark, data_dir)
    periods = consolidation.latest_periods_of_members(t.ledger_members, n)
    chosen = t.ledger_members.join(
        members.member_periods(t.ledger_members).join(periods, ["year", "quarter"], "left_semi").select("member_id"),
        "member_id",
        "left_semi",
    )
    versions = t.ledger_members.join(chosen.select("archive_path").distinct(), "archive_path", "left_semi")
    return write_consolidation(versions, t.ledger_lines, out_dir)
