"""Approximate summaries that stay cheap at any scale: sketches merged across partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.star import with_operator_attributes


def approx_amount_quantiles(expenses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-null amounts per quarter.

    percentile_approx keeps a mergeable quantile summary per partition;
    with `accuracy` A the rank error is at most n / A, and each answer is
    an amount that occurs in the period.
    """
    return (
        expenses.where(F.col("amount").isNotNull())
        .groupBy("year", "quarter")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .select("year", "quarter", "n",
                *[F.col("q")[i].cast("decimal(18,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_distinct_operators_by_state(expenses: DataFrame, operators: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ estimates of distinct operators per state.

    Lines are counted per operator before the dimension is attached, so the
    join sees one row per operator.
    """
    per_operator = expenses.groupBy("operator_id").agg(F.count(F.lit(1)).alias("lines"))
    joined = with_operator_attributes(per_operator, operators, "state")
    return (
        joined.where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.approx_count_distinct("operator_id", rsd).cast("double").alias("approx_operators"),
        )
    )


def approx_heavy_operators(expenses: DataFrame, support: float = 0.015) -> DataFrame:
    """Operators holding at least `support` of all expense rows, with their row counts.

    Counting per operator aggregates partially on every partition, so the
    shuffle carries one row per operator and partition; the counts are
    exact, well within any stated error, and the heavy operator never
    gathers its rows in one task. The threshold is a scalar subquery.
    """
    n = expenses.agg(F.count(F.lit(1))).scalar()
    counts = expenses.groupBy("operator_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= n * F.lit(support))
