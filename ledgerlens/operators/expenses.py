"""Expense analytics over the star schema.

The fact table is narrow and large; the operator dimension has one row per
operator. Every query here first aggregates facts per operator (and period
where needed) and only then joins the dimension, so the join sees one row
per operator-period instead of every line, and the operator holding a
large share of lines is absorbed by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import period_key, quarter_index
from ledgerlens.operators.star import with_operator_attributes
from ledgerlens.operators.util import side_by_side

TOTAL = "decimal(28,2)"


def operator_period_totals(expenses: DataFrame) -> DataFrame:
    """Per (operator_id, year, quarter): total (null when all amounts are null), lines, non-null lines."""
    return expenses.groupBy("operator_id", "year", "quarter").agg(
        F.sum("amount").cast(TOTAL).alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amount_lines"),
    )


def operator_totals(expenses: DataFrame) -> DataFrame:
    """Per operator_id: total over all lines and number of lines."""
    return expenses.groupBy("operator_id").agg(
        F.sum("amount").cast(TOTAL).alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.count("amount").alias("amount_lines"),
    )


def period_bounds(expenses: DataFrame) -> DataFrame:
    """The first and last (year, quarter) of the fact table, null when empty."""
    bounds = expenses.agg(F.min(F.struct("year", "quarter")).alias("f"), F.max(F.struct("year", "quarter")).alias("l"))
    return bounds.select(
        F.col("f.year").alias("first_year"),
        F.col("f.quarter").alias("first_quarter"),
        F.col("l.year").alias("last_year"),
        F.col("l.quarter").alias("last_quarter"),
    )


def _bound_keys(totals: DataFrame) -> tuple[Column, Column]:
    """First and last period keys of the whole fact table, as one scalar subquery.

    Read from the per-operator-period totals (every fact row has its
    period there), so the subquery can reuse the totals' exchange instead
    of scanning the facts again.
    """
    key = period_key(F.col("year"), F.col("quarter"))
    bounds = totals.agg(F.struct(F.min(key).alias("lo"), F.max(key).alias("hi"))).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def endpoint_sums(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per operator: sums in the table's first and last periods (0 when nothing there).

    Also carries `last_amount_lines`, the number of non-null amounts in the
    last period, for the variant that needs data at both ends.
    """
    totals = operator_period_totals(expenses)
    first_key, last_key = _bound_keys(totals)
    totals = totals.withColumn("pkey", period_key(F.col("year"), F.col("quarter")))
    per_operator = totals.groupBy("operator_id").agg(
        F.sum(F.when(F.col("pkey") == first_key, F.col("total"))).alias("first_amount"),
        F.sum(F.when(F.col("pkey") == last_key, F.col("total"))).alias("last_amount"),
        F.sum(F.when(F.col("pkey") == last_key, F.col("amount_lines"))).alias("last_amount_lines"),
    )
    zero = F.lit(0).cast(TOTAL)
    return with_operator_attributes(per_operator, operators, "legal_name").select(
        "operator_id",
        "legal_name",
        F.coalesce(F.col("first_amount").cast(TOTAL), zero).alias("first_amount"),
        F.coalesce(F.col("last_amount").cast(TOTAL), zero).alias("last_amount"),
        F.coalesce(F.col("last_amount_lines"), F.lit(0)).alias("last_amount_lines"),
    )


def growth_percent(first: Column, last: Column) -> Column:
    """(last - first) / first * 100 as a double, from the exact decimal difference."""
    return F.try_divide((last - first).cast("double"), first.cast("double")) * F.lit(100.0)


def growth_all_operators(expenses: DataFrame, operators: DataFrame, require_both: bool = False) -> DataFrame:
    """Growth from the first to the last period for operators that spent in the first."""
    ends = endpoint_sums(expenses, operators).where(F.col("first_amount") > 0)
    if require_both:
        ends = ends.where(F.col("last_amount_lines") > 0)
    return ends.select(
        "operator_id",
        "legal_name",
        "first_amount",
        "last_amount",
        growth_percent(F.col("first_amount"), F.col("last_amount")).alias("growth_pct"),
    )


def top_growth(expenses: DataFrame, operators: DataFrame, k: int = 5, require_both: bool = False) -> DataFrame:
    """The k operators with the largest growth; ties by operator_id."""
    return (
        growth_all_operators(expenses, operators, require_both)
        .orderBy(F.col("growth_pct").desc(), F.col("operator_id").asc())
        .limit(k)
    )


def state_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per non-null state: total, distinct operators with rows and mean per operator."""
    per_operator = with_operator_attributes(operator_totals(expenses), operators, "state")
    return (
        per_operator.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.sum("total").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("operators"))
        .withColumn("mean_per_operator", F.try_divide(F.col("total").cast("double"), F.col("operators").cast("double")))
    )


def expenses_by_state(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """The k states with the largest totals, with the mean per operator."""
    return (
        state_totals(expenses, operators)
        .orderBy(F.col("total").desc(), F.col("state").asc())
        .limit(k)
        .select("state", "total", "mean_per_operator")
    )


def expenses_by_modality(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per modality ('N/D' included): total, operators and mean per operator."""
    per_operator = with_operator_attributes(operator_totals(expenses), operators, "modality")
    return (
        per_operator.groupBy("modality")
        .agg(F.sum("total").cast(TOTAL).alias("total"), F.count(F.lit(1)).alias("operators"))
        .withColumn("mean_per_operator", F.try_divide(F.col("total").cast("double"), F.col("operators").cast("double")))
    )


def state_quarter_totals(expenses: DataFrame, operators: DataFrame) -> DataFrame:
    """Per (state, year, quarter): total, distinct operators and lines."""
    per = with_operator_attributes(operator_period_totals(expenses), operators, "state")
    return (
        per.where(F.col("state").isNotNull())
        .groupBy("state", "year", "quarter")
        .agg(
            F.sum("total").cast(TOTAL).alias("total"),
            F.count(F.lit(1)).alias("operators"),
            F.sum("lines").cast("bigint").alias("lines"),
        )
    )


def consistently_above_mean(expenses: DataFrame, operators: DataFrame, min_periods: int = 2) -> DataFrame:
    """Operators with a line above the global line mean in at least `min_periods` quarters.

    amount > sum / count is tested as amount * count > sum, exactly, so
    the rounding of a decimal mean never decides a borderline line.
    """
    totals = operator_period_totals(expenses)
    stats = totals.agg(F.struct(F.sum("total").alias("s"), F.sum("amount_lines").alias("n"))).scalar()
    total, count = stats.getField("s"), stats.getField("n")
    above = expenses.where(F.col("amount") * count.cast("decimal(20,0)") > total)
    periods = above.groupBy("operator_id").agg(F.count_distinct("year", "quarter").alias("periods_above"))
    return (
        with_operator_attributes(periods.where(F.col("periods_above") >= min_periods), operators, "legal_name", "state")
        .select("operator_id", "legal_name", "state", "periods_above")
        .orderBy(F.col("periods_above").desc(), F.col("operator_id").asc())
    )


def overall_statistics(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """Total and line mean of all facts (0 when none), and the k names with the largest totals.

    Names are grouped alone, so namesakes merge. Totals per operator are
    computed before the dimension join.
    """
    per_operator = operator_totals(expenses)
    head = per_operator.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast(TOTAL).alias("total"),
        F.coalesce(
            F.try_divide(F.sum("total").cast("double"), F.sum("amount_lines").cast("double")), F.lit(0.0)
        ).alias("mean"),
    )
    by_name = (
        with_operator_attributes(per_operator, operators, "legal_name")
        .groupBy("legal_name")
        .agg(F.sum("total").cast(TOTAL).alias("total"))
        .where(F.col("total").isNotNull())
        .orderBy(F.col("total").desc(), F.col("legal_name").asc())
        .limit(k)
    )
    ranked = by_name.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("total"), F.col("legal_name"), F.col("total")))).alias("ranked")
    )
    top = ranked.select(
        F.transform("ranked", lambda r: F.struct(r.getField("legal_name").alias("legal_name"),
                                                  r.getField("total").alias("total"))).alias("top_5")
    )
    return side_by_side(head, top)


def quarter_over_quarter_growth(expenses: DataFrame) -> DataFrame:
    """Per operator and quarter, the change against the immediately preceding calendar quarter."""
    totals = operator_period_totals(expenses).select(
        "operator_id", "year", "quarter",
        F.coalesce(F.col("total"), F.lit(0).cast(TOTAL)).alias("total"),
        quarter_index(F.col("year"), F.col("quarter")).alias("t"),
    )
    previous = totals.select("operator_id", (F.col("t") + 1).alias("t"), F.col("total").alias("previous_total"))
    return totals.join(previous, ["operator_id", "t"]).select(
        "operator_id",
        "year",
        "quarter",
        "previous_total",
        "total",
        F.when(F.col("previous_total") != 0, growth_percent(F.col("previous_total"), F.col("total"))).alias("growth_pct"),
    )


def top_spenders_per_quarter(expenses: DataFrame, operators: DataFrame, k: int = 5) -> DataFrame:
    """For every quarter, the k operators with the largest totals.

    The ranking window is partitioned by period over operator-period
    totals, so each group has at most one row per operator.
    """
    totals = with_operator_attributes(operator_period_totals(expenses), operators, "legal_name")
    totals = totals.withColumn("total", F.coalesce(F.col("total"), F.lit(0).cast(TOTAL)))
    rank = Window.partitionBy("year", "quarter").orderBy(F.col("total").desc(), F.col("operator_id").asc())
    return (
        totals.withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k)
        .select("year", "quarter", F.col("rank").cast("int").alias("rank"), "operator_id", "legal_name", "total")
    )


def _period_stats(expenses: DataFrame, min_periods: int) -> DataFrame:
    totals = operator_period_totals(expenses).withColumn("y", F.col("total").cast("double"))
    return (
        totals.groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.avg("y").alias("mean"),
            F.stddev_samp("y").alias("stddev"),
            F.regr_slope("y", quarter_index(F.col("year"), F.col("quarter")).cast("double")).alias("slope"),
            F.regr_intercept("y", quarter_index(F.col("year"), F.col("quarter")).cast("double")).alias("intercept"),
        )
        .where(F.col("periods") >= min_periods)
    )


def quarterly_volatility_ranking(expenses: DataFrame, operators: DataFrame, min_periods: int = 4) -> DataFrame:
    """Operators ranked by the coefficient of variation of their quarterly totals."""
    stats = _period_stats(expenses, min_periods)
    return (
        with_operator_attributes(stats, operators, "legal_name")
        .select(
            "operator_id",
            "legal_name",
            "periods",
            "mean",
            "stddev",
            F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"),
        )
        .orderBy(F.col("cv").desc_nulls_last(), F.col("operator_id").asc())
    )


def forecast_operator_expenses(expenses: DataFrame, min_periods: int = 4) -> DataFrame:
    """Least-squares trend of each operator's quarterly totals, projected one quarter past the table's end."""
    last = operator_period_totals(expenses).agg(F.max(quarter_index(F.col("year"), F.col("quarter")))).scalar()
    return _period_stats(expenses, min_periods).select(
        "operator_id",
        "periods",
        "slope",
        (F.col("intercept") + F.col("slope") * (last + 1).cast("double")).alias("predicted"),
    )
