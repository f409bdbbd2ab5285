"""Enrichment, report and star-schema jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import enrichment, report, star
from ledgerlens.plans.model import LedgerModel


def enrich_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed expense lines joined to the registry, with defaults and tax-id flags."""
    return LedgerModel(spark, data_dir).enriched


def enrichment_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the enrichment run."""
    m = LedgerModel(spark, data_dir)
    return enrichment.enrichment_quality_counts(m.consolidated, m.registry)


def cnpj_invalid_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines with a failing tax id, by reason."""
    return enrichment.cnpj_invalid_reasons(LedgerModel(spark, data_dir).flagged)


def unmatched_expense_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators with expenses and no registry row."""
    return enrichment.unmatched_expense_operators(LedgerModel(spark, data_dir).flagged)


def standardize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines with one standard name per tax id."""
    return enrichment.standardize_names(LedgerModel(spark, data_dir).enriched)


def operator_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator and quarter: lines, total and negative total."""
    return report.operator_quarter_totals(LedgerModel(spark, data_dir).enriched)


def operator_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, state and tax id: total, quarterly mean and deviation; largest first."""
    m = LedgerModel(spark, data_dir)
    return report.operator_report(enrichment.enriched_quarter_sums(m.consolidated, m.registry))


def format_report_br(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator report with Brazilian number formatting."""
    return report.format_report_br(operator_report(spark, data_dir))


def build_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator dimension: one row per operator with expense lines."""
    return LedgerModel(spark, data_dir).operators


def build_expenses(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The expense fact table with stable ids and one load time."""
    return LedgerModel(spark, data_dir, loaded_at or load_time()).expenses


def orphan_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense rows whose operator is missing from the dimension."""
    m = LedgerModel(spark, data_dir)
    return star.orphan_expenses(m.expenses, m.operators)


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and length violations of the star tables."""
    m = LedgerModel(spark, data_dir)
    return star.star_constraint_audit(m.operators, m.expenses)


def load_time() -> dt.datetime:
    """The load time stamped on a batch of facts: now, to the second, in UTC."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
