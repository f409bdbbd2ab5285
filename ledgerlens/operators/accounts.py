"""Chart-of-accounts structure: leaf accounts and parent/child roll-up checks.

Parents and children both carry balances. Relations are found with an
equi-join on generated account prefixes (an account code has a bounded
number of characters), never by pairing all accounts of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import parse_br_amount
from ledgerlens.functions.keys import leading_int
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators.consolidation import kept_lines, lines_of_counted_members

TOTAL = "decimal(28,2)"
GROUP = ("member_id", "operator_id")


def proper_prefixes(df: DataFrame, account: str = "account") -> DataFrame:
    """Every proper prefix of each account, with its length, as rows."""
    return df.select(
        "*",
        F.explode(
            F.when(F.length(account) > 1, F.sequence(F.lit(1), F.length(account) - 1))
        ).alias("prefix_len"),
    ).withColumn("prefix", F.substring(F.col(account), F.lit(1), F.col("prefix_len")))


def with_leaf_flag(members: DataFrame, lines: DataFrame, **columns: Column) -> DataFrame:
    """Consolidated lines with an operator, their account, the given columns and `is_leaf`.

    A line is not a leaf when another line of the same member and operator
    has a longer account starting with its account, i.e. its account is a
    proper prefix of some account of the group.
    """
    kept = kept_lines(members, lines, account=strip_ws(F.col("cd_conta_contabil")), **columns).where(F.col("operator_id").isNotNull())
    parents = proper_prefixes(kept.select(*GROUP, "account")).select(
        *GROUP, F.col("prefix").alias("account")
    ).distinct()
    flagged = kept.join(parents.withColumn("is_parent", F.lit(True)), [*GROUP, "account"], "left")
    return flagged.withColumn("is_leaf", F.col("is_parent").isNull()).drop("is_parent")


def leaf_account_expenses(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (operator_id, year, quarter): all lines and totals, and those of leaf accounts only."""
    return with_leaf_flag(members, lines).groupBy("operator_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_leaf").alias("leaf_lines"),
        F.sum("amount").cast(TOTAL).alias("all_total"),
        F.sum(F.when(F.col("is_leaf"), F.col("amount"))).cast(TOTAL).alias("leaf_total"),
    )


def quarter_movements(members: DataFrame, lines: DataFrame) -> DataFrame:
    """What each operator spent within each quarter: closing minus opening balances of its leaf accounts.

    Lines without a readable opening or closing balance are counted, not summed.
    """
    leaves = with_leaf_flag(members, lines, opening=parse_br_amount(F.col("vl_saldo_inicial"))).where("is_leaf")
    movement = F.col("amount") - F.col("opening")
    return leaves.groupBy("operator_id", "year", "quarter").agg(
        F.count(F.lit(1)).alias("leaf_lines"),
        F.count_if(movement.isNull()).alias("incomplete_lines"),
        F.coalesce(F.sum(movement), F.lit(0)).cast(TOTAL).alias("movement"),
    )


def expenses_by_account(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Quarterly totals of every account, with its parent account and its most frequent description.

    The ledger is read once: its sums per account, description, quarter and
    operator are written to the checkpoint folder, and all else comes from them.
    """
    kept = kept_lines(members, lines, account=strip_ws(F.col("cd_conta_contabil")), description=F.col("descricao"))
    sums = kept.groupBy("account", "description", "year", "quarter", "operator_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("total")
    ).checkpoint()
    totals = (
        sums.groupBy("account", "year", "quarter", "operator_id").agg(F.sum("total").alias("total"))
        .groupBy("account", "year", "quarter")
        .agg(F.count("operator_id").alias("operators"), F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total"))
    )
    texts = sums.where("description is not null").groupBy("account", "description").agg(F.sum("lines").alias("lines"))
    usual = texts.groupBy("account").agg(F.min_by("description", F.struct(-F.col("lines"), "description")).alias("description"))
    accounts = sums.select("account").distinct()
    parents = (
        proper_prefixes(accounts)
        .join(accounts.select(F.col("account").alias("prefix")), "prefix")
        .groupBy("account")
        .agg(F.max_by("prefix", "prefix_len").alias("parent"))
    )
    return totals.join(usual, "account", "left").join(parents, "account", "left").select(
        "account", "year", "quarter", "parent", "description", "operators", "total"
    )


def with_parent(accounts: DataFrame, lengths: list[int]) -> DataFrame:
    """Add `parent`, the longest proper prefix of an account that is itself an account of its group.

    `accounts` has every account of a group once, and `lengths` lists how
    long accounts are. In text order, whatever stands between a parent and
    its sub-account starts with the parent too. So the parent is, for one of
    the lengths, the last account of that length before the sub-account.
    """
    earlier = Window.partitionBy(*GROUP).orderBy("account").rowsBetween(Window.unboundedPreceding, -1)
    of_length = {f"last_{n}": F.last(F.when(F.length("account") == n, F.col("account")), ignorenulls=True).over(earlier) for n in sorted(lengths, reverse=True)}
    starts = [F.when((F.length(name) < F.length("account")) & F.col("account").startswith(F.col(name)), F.col(name)) for name in of_length]
    return accounts.withColumns(of_length).withColumn("parent", F.coalesce(*starts, F.lit(None))).drop(*of_length)


def account_rollup_check(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Accounts whose balance differs from the sum of their direct sub-accounts.

    Within (member_id, operator_id), the parent of an account is its longest
    proper prefix that is itself an account of the group. Lines are dealt by
    that group once, and every later step works within it.
    """
    raw = lines_of_counted_members(members, lines, "reg_ans", "cd_conta_contabil", "vl_saldo_final").where(
        F.col("extra_fields").isNull()
    )
    valued = raw.select(
        "member_id",
        "line_no",
        leading_int(F.col("reg_ans")).alias("operator_id"),
        strip_ws(F.col("cd_conta_contabil")).alias("account"),
        parse_br_amount(F.col("vl_saldo_final")).alias("amount"),
    ).where("operator_id is not null and amount is not null and account <> ''")
    balances = valued.repartition(*GROUP).distinct().groupBy(*GROUP, "account").agg(F.sum("amount").alias("amount"))
    length = F.length(strip_ws(F.col("cd_conta_contabil")))
    lengths = [r.n for r in lines.select(length.alias("n")).where("n > 0").distinct().collect()]
    roles = F.array(
        F.struct("account", F.col("amount").alias("own"), F.lit(None).cast(TOTAL).alias("child")),
        F.struct(F.col("parent").alias("account"), F.lit(None).cast(TOTAL).alias("own"), F.col("amount").alias("child")),
    )
    both = with_parent(balances, lengths).select(*GROUP, F.inline(roles)).where("account is not null").groupBy(*GROUP, "account").agg(
        F.max("own").cast(TOTAL).alias("parent_amount"),
        F.sum("child").cast(TOTAL).alias("children_amount"),
        F.count("child").alias("children"),
    )
    return both.where("parent_amount <> children_amount")
