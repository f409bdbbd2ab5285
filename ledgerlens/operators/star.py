"""The star schema: operator dimension and expense fact, and their audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.keys import clean_state, placeholder_name

OPERATOR_COLUMNS = ("operator_id", "cnpj", "legal_name", "modality", "state")
EXPENSE_COLUMNS = (
    "expense_id",
    "member_id",
    "line_no",
    "operator_id",
    "period_label",
    "year",
    "quarter",
    "amount",
    "loaded_at",
)

# Column length limits declared by the star schema.
OPERATOR_LENGTH_LIMITS = (("cnpj", 20), ("legal_name", 255), ("modality", 100), ("state", 2))
EXPENSE_LENGTH_LIMITS = (("period_label", 10),)


def operators_from_ids(operator_ids: DataFrame, registry: DataFrame) -> DataFrame:
    """The operator dimension for a set of operator numbers with expense lines.

    Gives the same rows as `build_operators` over the enriched lines: every
    line of an operator carries the same attributes, its registry row or
    the defaults of an unmatched operator. Built from operator numbers
    alone, it can share the fact side's aggregation instead of reading the
    ledger again.
    """
    reg = registry.select("operator_id", "cnpj", "legal_name", "modality", "state")
    joined = operator_ids.select("operator_id").join(reg, "operator_id", "left")
    return joined.select(
        "operator_id",
        F.coalesce(F.col("cnpj"), F.lit("N/D")).alias("cnpj"),
        F.coalesce(F.col("legal_name"), placeholder_name(F.col("operator_id"))).alias("legal_name"),
        F.coalesce(F.col("modality"), F.lit("N/D")).alias("modality"),
        clean_state(F.coalesce(F.col("state"), F.lit("N/D"))).alias("state"),
    )


class RegistryAttributes:
    """Operator attributes taken straight from the prepared registry.

    `attach` gives rows keyed by operator_id the dimension's attributes
    without building the dimension: a left join to the registry (one row
    per operator) plus the defaults of an unmatched operator, exactly as
    `operators_from_ids` computes them. Jobs that start from the raw
    tables use it so that the ledger is read once, for the facts only.
    """

    def __init__(self, registry: DataFrame):
        self.registry = registry

    def attach(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        reg = self.registry.select("operator_id", *[F.col(c).alias(f"_reg_{c}") for c in OPERATOR_COLUMNS[1:]])
        defaults = {
            "cnpj": F.coalesce(F.col("_reg_cnpj"), F.lit("N/D")),
            "legal_name": F.coalesce(F.col("_reg_legal_name"), placeholder_name(F.col("operator_id"))),
            "modality": F.coalesce(F.col("_reg_modality"), F.lit("N/D")),
            "state": clean_state(F.coalesce(F.col("_reg_state"), F.lit("N/D"))),
        }
        joined = df.join(reg, "operator_id", "left")
        return joined.select(*df.columns, *[defaults[c].alias(c) for c in columns])


def with_operator_attributes(df: DataFrame, operators, *columns: str) -> DataFrame:
    """Rows of `df` (keyed by operator_id) with the named dimension attributes.

    `operators` is the dimension table (inner join) or `RegistryAttributes`.
    """
    if isinstance(operators, RegistryAttributes):
        return operators.attach(df, columns)
    return df.join(operators.select("operator_id", *columns), "operator_id")


def line_ordinal():
    """Order of 'first' lines: newest year and quarter first, then member_id, then line_no."""
    return F.struct(-F.col("year"), -F.col("quarter"), F.col("member_id"), F.col("line_no"))


def build_operators(enriched: DataFrame) -> DataFrame:
    """One row per operator with expense lines, attributes from its first line.

    min_by aggregates partially on every partition, so the operator that
    holds a large share of the lines costs one partial row per partition.
    """
    first = enriched.groupBy("operator_id").agg(
        F.min_by(F.struct("cnpj", "legal_name", "modality", "state"), line_ordinal()).alias("a")
    )
    return first.select(
        "operator_id",
        F.col("a.cnpj").alias("cnpj"),
        F.col("a.legal_name").alias("legal_name"),
        F.col("a.modality").alias("modality"),
        clean_state(F.col("a.state")).alias("state"),
    )


def expense_id(member_id, line_no):
    """A stable 64-bit id for a ledger line: member_id in the high 32 bits, line_no in the low.

    Injective while member ids stay below 2^31 and line numbers below 2^32,
    so ids never collide the way hashes can at this table's size.
    """
    return F.shiftleft(member_id.cast("bigint"), 32) + line_no.cast("bigint")


def build_expenses(consolidated: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The expense fact: consolidated lines with an operator, a stable id and the load time.

    A load time without a zone is UTC, wherever the driver runs.
    """
    if loaded_at is not None and loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    load_time = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return consolidated.where(F.col("operator_id").isNotNull()).select(
        expense_id(F.col("member_id"), F.col("line_no")).alias("expense_id"),
        "member_id",
        "line_no",
        "operator_id",
        "period_label",
        "year",
        "quarter",
        "amount",
        load_time.alias("loaded_at"),
    )


def orphan_expenses(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Foreign-key check: expense rows whose operator is missing from the dimension."""
    return (
        expenses.where(F.col("operator_id").isNotNull())
        .join(operators.select("operator_id"), "operator_id", "left_anti")
        .select("member_id", "line_no", "operator_id")
    )


def _key_checks(df: DataFrame, key: str, table: str, limits) -> DataFrame:
    dup_counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    duplicates = dup_counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")).scalar()
    per_row = df.agg(
        F.count_if(F.col(key).isNull()).alias("null key"),
        *[F.count_if(F.length(F.col(c)) > n).alias(f"{c} over {n}") for c, n in limits],
    )
    names = ["null key", *[f"{c} over {n}" for c, n in limits]]
    checks = F.array(
        F.struct(F.lit("duplicate key").alias("check"), duplicates.alias("violations")),
        *[F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("bigint").alias("violations")) for n in names],
    )
    return per_row.select(F.lit(table).alias("table_name"), F.inline(checks))


def star_constraint_audit(operators: DataFrame, expenses: DataFrame) -> DataFrame:
    """Declared key and length limits of both star tables; checks with violations only."""
    audit = _key_checks(operators, "operator_id", "operators", OPERATOR_LENGTH_LIMITS).unionByName(
        _key_checks(expenses, "expense_id", "expenses", EXPENSE_LENGTH_LIMITS)
    )
    return audit.where(F.col("violations") > 0)
