"""The per-operator expense report and its presentation for people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.amounts import format_br
from ledgerlens.functions.periods import period_caption

TOTAL = "decimal(28,2)"
REPORT_COLUMNS = ("legal_name", "state", "cnpj", "total", "quarterly_mean", "quarterly_stddev")
# Column headers of the delimited report, in REPORT_COLUMNS order.
REPORT_HEADERS = ("RazaoSocial", "UF", "CNPJ", "DespesaTotal", "MediaTrimestral", "DesvioPadraoTrimestral")


def operator_report(enriched: DataFrame) -> DataFrame:
    """Total per (name, state, tax id) with mean and sample deviation of quarterly totals per (name, state).

    Takes enriched lines, or sums of them per quarter. One pass aggregates to (name, state, tax id,
    period); both grains are derived from that small result. Tax ids that
    share a name and state get the same pooled statistics.
    """
    per_period = enriched.groupBy("legal_name", "state", "cnpj", "year", "quarter").agg(
        F.sum("amount").alias("amount")
    )
    totals = per_period.groupBy("legal_name", "state", "cnpj").agg(F.sum("amount").alias("total"))
    quarters = per_period.groupBy("legal_name", "state", "year", "quarter").agg(F.sum("amount").alias("q"))
    stats = quarters.groupBy("legal_name", "state").agg(
        F.avg("q").alias("mean"), F.stddev_samp(F.col("q").cast("double")).alias("sd")
    )
    return (
        totals.join(stats, ["legal_name", "state"], "left")
        .select(
            "legal_name",
            "state",
            "cnpj",
            F.round("total", 2).cast(TOTAL).alias("total"),
            F.round("mean", 2).cast(TOTAL).alias("quarterly_mean"),
            F.round(F.coalesce(F.col("sd"), F.lit(0.0)), 2).alias("quarterly_stddev"),
        )
        .orderBy(F.col("total").desc(), "legal_name", "state", "cnpj")
    )


def format_report_br(report: DataFrame) -> DataFrame:
    """The report with Brazilian number formatting and an 'R$ ' label."""
    return report.select(
        "legal_name",
        "state",
        "cnpj",
        format_br(F.col("total")).alias("total_text"),
        format_br(F.col("quarterly_mean")).alias("mean_text"),
        format_br(F.col("quarterly_stddev")).alias("stddev_text"),
        F.concat(F.lit("R$ "), format_br(F.col("total"))).alias("label"),
    )


def operator_quarter_totals(enriched: DataFrame) -> DataFrame:
    """Per (operator, year, quarter): label, lines, total and total of negative amounts."""
    return enriched.groupBy("operator_id", "year", "quarter").agg(
        F.first("period_label").alias("period_label"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("amount").cast(TOTAL).alias("total"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast(TOTAL).alias("negative_total"),
    )


def fact_sheet_histories(expenses: DataFrame) -> DataFrame:
    """Per operator its total and its captioned history, newest period first, as text for people.

    Returns (operator_id, total_text, history); history holds one (caption,
    amount_text) per period with expense lines. Unreadable amounts count as 0.
    """
    def money(amount: Column) -> Column:
        return F.concat(F.lit("R$ "), format_br(amount))

    periods = expenses.groupBy("operator_id", "year", "quarter", "period_label").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    newest_first = F.array_sort(F.collect_list(F.struct((-F.col("year")).alias("y"), (-F.col("quarter")).alias("q"), "period_label", "year", "amount")))
    entry = lambda p: F.struct(period_caption(p.period_label, p.year).alias("caption"), money(p.amount).alias("amount_text"))
    return periods.groupBy("operator_id").agg(
        money(F.sum("amount")).alias("total_text"), F.transform(newest_first, entry).alias("history"))
