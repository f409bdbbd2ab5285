"""Checks on raw ledger lines: parsing, repeats, filters, restatements and counts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import parse_br_amount
from ledgerlens.functions.keys import leading_int
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.consolidation import (
    EXPENSE_ACCOUNT_PREFIX,
    consolidate_with_raw,
    description_matches,
    expense_filter,
    kept_lines,
    lines_of_counted_members,
)


def parse_amounts(lines: DataFrame) -> DataFrame:
    """Opening and closing balances of every distinct line as decimal(18,2)."""
    return lines.dropDuplicates(["member_id", "line_no"]).select(
        "member_id",
        "line_no",
        parse_br_amount(F.col("vl_saldo_inicial")).alias("opening"),
        parse_br_amount(F.col("vl_saldo_final")).alias("closing"),
    )


def extract_operator_ids(lines: DataFrame) -> DataFrame:
    """The integer operator number of every distinct line."""
    return lines.dropDuplicates(["member_id", "line_no"]).select(
        "member_id", "line_no", leading_int(F.col("reg_ans")).alias("operator_id")
    )


def duplicate_ledger_lines(lines: DataFrame) -> DataFrame:
    """(member_id, line_no) pairs delivered more than once, with their number of copies."""
    return (
        lines.groupBy("member_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def amount_parse_failures(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Raw closing-balance texts of kept lines that did not parse, with their line counts."""
    kept = consolidate_with_raw(members, lines)
    return (
        kept.where(F.col("raw_amount").isNotNull() & F.col("amount").isNull())
        .groupBy(F.col("raw_amount").alias("raw"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def description_filter_audit(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Group-4 lines per (description, member has the column): whether the filter keeps them."""
    audited = lines_of_counted_members(members, lines, "cd_conta_contabil", "descricao").where(
        F.col("extra_fields").isNull() & strip_ws(F.col("cd_conta_contabil")).startswith(EXPENSE_ACCOUNT_PREFIX)
    )
    counted = audited.select("member_id", "line_no", "descricao", "has_description").distinct()
    kept = ~F.col("has_description") | F.coalesce(description_matches(F.col("descricao")), F.lit(False))
    return counted.groupBy("descricao", F.col("has_description").alias("has_column")).agg(
        F.first(kept).alias("kept"), F.count(F.lit(1)).alias("lines")
    )


def ledger_quality_counts(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Per period: lines read, over-long lines dropped, kept, zero, negative, unparsed and keyless.

    Lines are flagged as consolidation would treat them before repeats are
    removed, so one pass over the ledger gives all counts.
    """
    joined = lines_of_counted_members(members, lines, "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_final")
    overlong = F.col("extra_fields").isNotNull()
    passes = expense_filter(strip_ws(F.col("cd_conta_contabil")), F.col("descricao"), F.col("has_description"))
    kept = ~overlong & F.coalesce(passes, F.lit(False))
    flagged = joined.select(
        "member_id", "line_no", "year", "quarter", overlong.alias("overlong"), kept.alias("kept"),
        F.when(kept, parse_br_amount(F.col("vl_saldo_final"))).alias("amount"),
        F.when(kept, leading_int(F.col("reg_ans"))).alias("operator_id"),
    ).distinct()
    return flagged.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if("overlong").alias("overlong_dropped"),
        F.count_if("kept").alias("kept"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("kept") & F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("kept") & F.col("operator_id").isNull()).alias("null_operator"),
    )


def restatement_changes(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Line-by-line differences between a republished member and the version it replaces.

    Versions are ranked inside each (archive_path, member_name) group, a
    window over member metadata. Only the latest two versions' lines are
    read past the join, and they are compared with a full outer equi-join
    on (archive_path, member_name, line_no).
    """
    versions = Window.partitionBy("archive_path", "member_name").orderBy(
        F.col("published_at").desc(), F.col("member_id").desc()
    )
    ranked = members.select(
        "member_id", "archive_path", "member_name", F.row_number().over(versions).alias("v"),
        F.count(F.lit(1)).over(Window.partitionBy("archive_path", "member_name")).alias("n"),
    ).where((F.col("n") >= 2) & (F.col("v") <= 2))
    pair = ranked.groupBy("archive_path", "member_name").agg(
        F.max(F.when(F.col("v") == 1, F.col("member_id"))).alias("new_member_id"),
        F.max(F.when(F.col("v") == 2, F.col("member_id"))).alias("old_member_id"),
    )
    version_lines = (
        lines.select("member_id", "line_no", "vl_saldo_final")
        .join(ranked.select("member_id", "archive_path", "member_name", "v"), "member_id")
        .dropDuplicates(["member_id", "line_no"])
    )
    new = version_lines.where(F.col("v") == 1).select(
        "archive_path", "member_name", "line_no", F.col("vl_saldo_final").alias("new_raw"), F.lit(True).alias("in_new")
    )
    old = version_lines.where(F.col("v") == 2).select(
        "archive_path", "member_name", "line_no", F.col("vl_saldo_final").alias("old_raw"), F.lit(True).alias("in_old")
    )
    keys = ["archive_path", "member_name", "line_no"]
    compared = new.join(old, keys, "full_outer").where(
        F.col("in_new").isNull()
        | F.col("in_old").isNull()
        | ~strip_ws(F.col("new_raw")).eqNullSafe(strip_ws(F.col("old_raw")))
    )
    return compared.join(pair, ["archive_path", "member_name"]).select(
        *keys,
        "old_member_id",
        "new_member_id",
        parse_br_amount(F.col("old_raw")).alias("old_amount"),
        parse_br_amount(F.col("new_raw")).alias("new_amount"),
    )


def unusual_amounts(members: DataFrame, lines: DataFrame, min_lines: int = 8) -> DataFrame:
    """Lines whose amount lies far outside what the same operator reports on the same account.

    Bounds are 1.5 times the distance between the exact quartiles below the
    first and above the third. Groups of fewer than `min_lines` lines are
    not judged. One operator and account has a line per member at most a few
    times, so its group is small however long the ledger is.
    """
    kept = kept_lines(members, lines, account=strip_ws(F.col("cd_conta_contabil"))).where("operator_id is not null and amount is not null")
    group = Window.partitionBy("operator_id", "account")
    ranked = kept.select(
        "*",
        (F.row_number().over(group.orderBy("amount", "member_id", "line_no")) - 1).alias("place"),
        (F.count(F.lit(1)).over(group) - 1).alias("last"),
    ).where(F.col("last") >= min_lines - 1)

    def four_times_quartile(k: int) -> Column:
        """Four times the k-th quartile: exact, since it lies a number of quarters between two amounts."""
        below, quarters = F.floor(k * F.col("last") / 4), k * F.col("last") % 4
        low = F.max(F.when(F.col("place") == below, F.col("amount"))).over(group)
        high = F.max(F.when(F.col("place") == F.least(below + 1, F.col("last")), F.col("amount"))).over(group)
        return (low * (4 - quarters).cast("decimal(1,0)") + high * quarters.cast("decimal(1,0)")).cast("decimal(24,2)")

    eighth = F.lit(Decimal("0.125"))
    first, third = F.col("first"), F.col("third")
    bounded = ranked.select("*", four_times_quartile(1).alias("first"), four_times_quartile(3).alias("third")).select(
        "member_id", "line_no", "operator_id", "account", "year", "quarter", "amount",
        ((first * F.lit(Decimal(5)) - third * F.lit(Decimal(3))) * eighth).cast("decimal(28,5)").alias("lower"),
        ((third * F.lit(Decimal(5)) - first * F.lit(Decimal(3))) * eighth).cast("decimal(28,5)").alias("upper"),
    )
    return bounded.where("amount < lower or amount > upper")
