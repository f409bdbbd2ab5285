"""From raw ledger lines to claim-expense lines.

The ledger is the largest input. Everything here is row-local except one
de-duplication shuffle keyed by (member_id, line_no), which runs after the
account and description filters have removed most lines, and after a
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import parse_br_amount
from ledgerlens.functions.keys import leading_int, placeholder_name
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.members import counted_members

# Claim expenses are accounts of group 4 whose description names an event or a claim.
EXPENSE_ACCOUNT_PREFIX = "4"
EXPENSE_DESCRIPTION_WORDS = ("EVENTO", "SINISTRO")

CONSOLIDATED_COLUMNS = (
    "member_id",
    "line_no",
    "cnpj",
    "legal_name",
    "period_label",
    "year",
    "quarter",
    "amount",
    "operator_id",
)

_MEMBER_COLUMNS = ("member_id", "year", "quarter", "period_label", "has_description")


def description_matches(descricao: Column, words=EXPENSE_DESCRIPTION_WORDS) -> Column:
    """Case-insensitive containment of any of `words`; null never matches."""
    upper = F.upper(descricao)
    test = F.lit(False)
    for word in words:
        test = test | upper.contains(word)
    return test


def expense_filter(account: Column, descricao: Column, has_description: Column,
                   prefix: str = EXPENSE_ACCOUNT_PREFIX) -> Column:
    """The consolidation filter: account prefix, and the description test where the member has one."""
    return account.startswith(prefix) & (~has_description | F.coalesce(description_matches(descricao), F.lit(False)))


def lines_of_counted_members(members: DataFrame, lines: DataFrame, *columns: str) -> DataFrame:
    """Lines of counted members joined to their member's period, before de-duplication.

    The member side is a small table (one row per archive member); the
    planner broadcasts it once its size is known, so ledger lines are not
    shuffled for this join.
    """
    member_side = counted_members(members).select(*_MEMBER_COLUMNS)
    return lines.select("member_id", "line_no", "extra_fields", *columns).join(member_side, "member_id")


def kept_lines(members: DataFrame, lines: DataFrame, tasks: int | None = None, **columns: Column) -> DataFrame:
    """Lines that consolidation keeps, once each, with their member's period and the given columns.

    Over-long lines (with extra fields) are dropped and the account and
    description filters are applied first. Copies of a line are equal in
    every column, so repeats go by comparing the parsed values alone: texts
    are not shuffled, and the step hashes instead of sorting. With `tasks`,
    lines are dealt out to so many tasks before they are compared; otherwise
    each task first compares all that it reads.
    """
    joined = lines_of_counted_members(members, lines, "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final")
    kept = joined.where(
        F.col("extra_fields").isNull()
        & expense_filter(strip_ws(F.col("cd_conta_contabil")), F.col("descricao"), F.col("has_description"))
    )
    parsed = {
        "amount": parse_br_amount(F.col("vl_saldo_final")),
        "operator_id": leading_int(F.col("reg_ans")),
        **columns,
    }
    found = kept.select(
        "member_id", "line_no", "period_label", "year", "quarter", *(value.alias(name) for name, value in parsed.items())
    )
    return (found if tasks is None else found.repartition(tasks, "member_id", "line_no")).distinct()


def consolidate(members: DataFrame, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Claim-expense lines of all counted members, one row per (member_id, line_no).

    The amount is parsed from Brazilian text (null when unreadable) and the
    operator number comes from the leading digits of REG_ANS. For `tasks`, see
    `kept_lines`.
    """
    return kept_lines(members, lines, tasks).select(
        "member_id",
        "line_no",
        F.lit("N/D").alias("cnpj"),
        placeholder_name(F.col("operator_id")).alias("legal_name"),
        "period_label",
        "year",
        "quarter",
        "amount",
        "operator_id",
    )


def consolidate_with_raw(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Consolidated lines that also keep the raw balance text and the trimmed account code."""
    return kept_lines(members, lines, raw_amount=F.col("vl_saldo_final"), account=strip_ws(F.col("cd_conta_contabil")))


def latest_periods_of_members(members: DataFrame, n: int = 3) -> DataFrame:
    """The n latest (year, quarter) among counted members, as a small frame."""
    return (
        counted_members(members)
        .select("year", "quarter")
        .distinct()
        .orderBy(F.col("year").desc(), F.col("quarter").desc())
        .limit(n)
    )


def consolidate_latest(members: DataFrame, lines: DataFrame, n: int = 3) -> DataFrame:
    """Consolidated lines of the n latest periods that have counted members.

    The period filter is applied to the members before the ledger join, so
    only lines of those periods are read past the join.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    periods = latest_periods_of_members(members, n)
    chosen = members.join(
        counted_members(members).join(periods, ["year", "quarter"], "left_semi").select("archive_path").distinct(),
        "archive_path",
        "left_semi",
    )
    return consolidate(chosen, lines)


def drop_zero_amounts(consolidated: DataFrame) -> DataFrame:
    """Remove zero balances; negative reversals and unparsed (null) amounts stay."""
    return consolidated.where(~F.col("amount").eqNullSafe(F.lit(0)))
