"""Enrichment of consolidated expense lines with the operator registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.cnpj import cnpj_check_failure
from ledgerlens.functions.keys import placeholder_name

ENRICHED_COLUMNS = (
    "member_id",
    "line_no",
    "cnpj",
    "legal_name",
    "period_label",
    "year",
    "quarter",
    "amount",
    "operator_id",
    "modality",
    "state",
    "cnpj_valid",
)


def enrich_with_flags(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Enriched lines plus `matched`, `amount_was_null` and `invalid_reason` helper columns.

    The tax id is checked on the registry side, once per operator, before
    the join. The registry holds one row per operator; the join is a left
    equi-join on the operator number, broadcast by the planner once the
    registry's size is measured, so the skewed operator does not gather in
    one task.
    """
    reg = registry.select(
        "operator_id",
        F.col("cnpj").alias("reg_cnpj"),
        F.col("legal_name").alias("reg_name"),
        F.col("modality").alias("reg_modality"),
        F.col("state").alias("reg_state"),
        cnpj_check_failure(F.col("cnpj")).alias("reg_failure"),
        F.lit(True).alias("matched"),
    )
    keyed = consolidated.where(F.col("operator_id").isNotNull())
    joined = keyed.join(reg, "operator_id", "left")
    matched = F.coalesce(F.col("matched"), F.lit(False))
    reason = F.when(~matched, F.lit("unmatched")).otherwise(F.col("reg_failure"))
    return joined.select(
        "member_id",
        "line_no",
        F.coalesce(F.col("reg_cnpj"), F.lit("N/D")).alias("cnpj"),
        F.coalesce(F.col("reg_name"), F.col("legal_name")).alias("legal_name"),
        "period_label",
        "year",
        "quarter",
        F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount"),
        "operator_id",
        F.coalesce(F.col("reg_modality"), F.lit("N/D")).alias("modality"),
        F.coalesce(F.col("reg_state"), F.lit("N/D")).alias("state"),
        reason.isNull().alias("cnpj_valid"),
        matched.alias("matched"),
        F.col("amount").isNull().alias("amount_was_null"),
        reason.alias("invalid_reason"),
    )


def enrich(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Enriched lines: every keyed consolidated line, registry attributes or defaults, tax-id flag."""
    return enrich_with_flags(consolidated, registry).select(*ENRICHED_COLUMNS)


def enriched_quarter_sums(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """The enriched lines summed per operator and quarter: its name, state, tax id and amount.

    Lines are summed before the registry joins, so the join sees one row
    per operator and quarter.
    """
    sums = consolidated.where(F.col("operator_id").isNotNull()).groupBy("operator_id", "year", "quarter").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")
    )
    reg = registry.select("operator_id", *[F.col(c).alias(f"reg_{c}") for c in ("legal_name", "state", "cnpj")])
    return sums.join(reg, "operator_id", "left").select(
        F.coalesce("reg_legal_name", placeholder_name(F.col("operator_id"))).alias("legal_name"),
        F.coalesce("reg_state", F.lit("N/D")).alias("state"),
        F.coalesce("reg_cnpj", F.lit("N/D")).alias("cnpj"),
        "year", "quarter", "amount",
    )


def enrichment_quality_counts(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """One-row summary of an enrichment run.

    Lines are counted per operator first, so the ledger is read once and
    the registry joins one row per operator. An unreadable amount counts as
    null and, being replaced by 0, as zero.
    """
    per_operator = consolidated.groupBy("operator_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("amount").isNull()).alias("null_lines"),
        F.count_if(F.coalesce(F.col("amount"), F.lit(0)) == 0).alias("zero_lines"),
    )
    known = registry.select("operator_id", F.lit(True).alias("known"), cnpj_check_failure(F.col("cnpj")).alias("failure"))
    keyed, unmatched = F.col("operator_id").isNotNull(), F.col("known").isNull()

    def total(lines: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(lines))), F.lit(0)).cast("bigint")

    return per_operator.join(known, "operator_id", "left").agg(
        total("lines", F.lit(True)).alias("consolidated"),
        total("lines", ~keyed).alias("without_operator"),
        total("lines", keyed).alias("processed"),
        total("lines", keyed & unmatched).alias("unmatched"),
        total("lines", keyed & (unmatched | F.col("failure").isNotNull())).alias("invalid_cnpj"),
        total("null_lines", keyed).alias("null_amount"),
        total("zero_lines", keyed).alias("zero_amount"),
    )


def cnpj_invalid_reasons(flagged: DataFrame) -> DataFrame:
    """Enriched lines with a failing tax-id flag, by first failing reason."""
    return (
        flagged.where(~F.col("cnpj_valid"))
        .groupBy(F.col("invalid_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("decimal(28,2)").alias("total"))
    )


def unmatched_expense_operators(flagged: DataFrame) -> DataFrame:
    """Operators with expense lines but no registry row, with what they spent."""
    return (
        flagged.where(~F.col("matched"))
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("year", "quarter").alias("periods"),
            F.sum("amount").cast("decimal(28,2)").alias("total"),
            F.max(F.struct("year", "quarter")).alias("last"),
        )
        .select("operator_id", "lines", "periods", "total",
                F.col("last.year").alias("last_year"), F.col("last.quarter").alias("last_quarter"))
    )


def standardize_names(enriched: DataFrame) -> DataFrame:
    """Give all lines of one tax id the name of its first line (newest period first).

    The standard name per tax id is a partial aggregate (min_by), joined
    back on the tax id; 'N/D' lines keep their own names.
    """
    ordinal = F.struct(-F.col("year"), -F.col("quarter"), F.col("member_id"), F.col("line_no"))
    standard = (
        enriched.where(F.col("cnpj") != "N/D")
        .groupBy("cnpj")
        .agg(F.min_by("legal_name", ordinal).alias("standard_name"))
    )
    joined = enriched.join(standard, "cnpj", "left")
    name = F.coalesce(F.col("standard_name"), F.col("legal_name"))
    return joined.select(
        "member_id",
        "line_no",
        "cnpj",
        name.alias("legal_name"),
        (~name.eqNullSafe(F.col("legal_name"))).alias("renamed"),
    )
