"""Analytical questions over the star schema: growth, regions, volatility, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import approx, expenses, registry
from ledgerlens.plans.model import LedgerModel


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last period of the expense table."""
    return expenses.period_bounds(LedgerModel(spark, data_dir).expenses)


def endpoint_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator: expenses in the first and in the last period."""
    m = LedgerModel(spark, data_dir)
    return expenses.endpoint_sums(m.expenses, m.operator_attributes).drop("last_amount_lines")


def top_growth(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five operators with the largest growth from the first to the last period."""
    m = LedgerModel(spark, data_dir)
    return expenses.top_growth(m.expenses, m.operator_attributes, k)


def top_growth_both_ends(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top growth among operators with expenses at both ends."""
    m = LedgerModel(spark, data_dir)
    return expenses.top_growth(m.expenses, m.operator_attributes, k, require_both=True)


def growth_all_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every operator that spent in the first period."""
    m = LedgerModel(spark, data_dir)
    return expenses.growth_all_operators(m.expenses, m.operator_attributes)


def expenses_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five states with the largest totals and their mean per operator."""
    m = LedgerModel(spark, data_dir)
    return expenses.expenses_by_state(m.expenses, m.operator_attributes, k)


def state_totals_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, operator counts and mean per operator for every state."""
    m = LedgerModel(spark, data_dir)
    return expenses.state_totals(m.expenses, m.operator_attributes)


def expenses_as_of_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expenses per operator and quarter with the registry attributes valid at that time."""
    model = LedgerModel(spark, data_dir)
    totals = expenses.operator_period_totals(model.expenses).select(
        "operator_id", "year", "quarter", F.coalesce("total", F.lit(0)).cast("decimal(28,2)").alias("total"))
    return registry.attributes_as_of_quarter(totals, model.tables.registry_files, model.tables.registry_rows)


def expenses_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals, operator counts and mean per operator for every modality."""
    m = LedgerModel(spark, data_dir)
    return expenses.expenses_by_modality(m.expenses, m.operator_attributes)


def state_quarter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per state and quarter with operator and line counts."""
    m = LedgerModel(spark, data_dir)
    return expenses.state_quarter_totals(m.expenses, m.operator_attributes)


def consistently_above_mean(spark: SparkSession, data_dir: str, min_periods: int = 2) -> DataFrame:
    """Operators above the global line mean in at least two quarters."""
    m = LedgerModel(spark, data_dir)
    return expenses.consistently_above_mean(m.expenses, m.operator_attributes, min_periods)


def overall_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and mean of all lines, and the five names with the largest totals."""
    m = LedgerModel(spark, data_dir)
    return expenses.overall_statistics(m.expenses, m.operator_attributes)


def quarter_over_quarter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each operator's total against the preceding quarter."""
    return expenses.quarter_over_quarter_growth(LedgerModel(spark, data_dir).expenses)


def top_spenders_per_quarter(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five largest operators of every quarter."""
    m = LedgerModel(spark, data_dir)
    return expenses.top_spenders_per_quarter(m.expenses, m.operator_attributes, k)


def quarterly_volatility_ranking(spark: SparkSession, data_dir: str, min_periods: int = 4) -> DataFrame:
    """Operators ranked by the relative variation of their quarterly totals."""
    m = LedgerModel(spark, data_dir)
    return expenses.quarterly_volatility_ranking(m.expenses, m.operator_attributes, min_periods)


def forecast_operator_expenses(spark: SparkSession, data_dir: str, min_periods: int = 4) -> DataFrame:
    """Straight-line forecast of each operator's next quarter."""
    return expenses.forecast_operator_expenses(LedgerModel(spark, data_dir).expenses, min_periods)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line amounts per quarter."""
    return approx.approx_amount_quantiles(LedgerModel(spark, data_dir).expenses)


def approx_distinct_operators_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct operators per state."""
    m = LedgerModel(spark, data_dir)
    return approx.approx_distinct_operators_by_state(m.expenses, m.operator_attributes)


def approx_heavy_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators holding a large share of all expense lines."""
    return approx.approx_heavy_operators(LedgerModel(spark, data_dir).expenses)
