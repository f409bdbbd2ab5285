"""How expense totals changed over time, as members were republished and recalled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.consolidation import consolidate

TOTAL = "decimal(28,2)"
GROUP = ("operator_id", "year", "quarter")


def counting_times(members: DataFrame, recalls: DataFrame) -> DataFrame:
    """When each member version counts: member_id, starts and ends (null if it still does).

    A version counts from its publication until a later version of the same
    member is published or a recall names the member. Versions that never
    count are left out: those recalled at once, and all but the largest
    member_id of versions published together.
    """
    versions = Window.partitionBy("archive_path", "member_name").orderBy("published_at", "member_id")
    replaced = members.select(
        "member_id", "archive_path", "member_name", "published_at", F.lead("published_at").over(versions).alias("replaced_at")
    )
    recalled = replaced.join(recalls.select("archive_path", "member_name", "recalled_at"), ["archive_path", "member_name"], "left")
    void_from = F.min(F.when(F.col("recalled_at") >= F.col("published_at"), F.col("recalled_at")))
    times = recalled.groupBy("member_id", F.col("published_at").alias("starts"), "replaced_at").agg(void_from.alias("recalled_at"))
    return times.select("member_id", "starts", F.least("replaced_at", "recalled_at").alias("ends")).where("ends is null or ends > starts")


def expense_total_revisions(members: DataFrame, lines: DataFrame, recalls: DataFrame) -> DataFrame:
    """Every total that an operator's quarter ever had, with the time for which it held.

    The ledger is read once and summed per member version. Each sum is added
    when its version starts to count and taken off when it ends; running
    sums over these few moments give the totals.
    """
    # Under names of their own, all versions of a member are consolidated, superseded ones too.
    versions = members.withColumn("member_name", F.concat_ws("/", "member_id", "member_name"))
    sums = (
        consolidate(versions, lines)
        .where("operator_id is not null")
        .groupBy("member_id", *GROUP)
        .agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast(TOTAL).alias("total"))
    )
    moments = F.array(
        F.struct(F.col("starts").alias("at"), F.col("lines"), F.col("total")),
        F.struct(F.col("ends").alias("at"), (-F.col("lines")).alias("lines"), (-F.col("total")).cast(TOTAL).alias("total")),
    )
    changes = sums.join(counting_times(members, recalls), "member_id").select(*GROUP, F.inline(moments)).where("at is not null")
    by_moment = changes.groupBy(*GROUP, "at").agg(F.sum("lines").alias("lines"), F.sum("total").alias("total"))

    in_order = Window.partitionBy(*GROUP).orderBy("at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    held = by_moment.select(*GROUP, "at", F.when(F.sum("lines").over(so_far) > 0, F.sum("total").over(so_far).cast(TOTAL)).alias("total"))
    changed = held.withColumn("before", F.lag("total").over(in_order)).where(~F.col("total").eqNullSafe(F.col("before")))
    return changed.withColumn("valid_to", F.lead("at").over(in_order)).where("total is not null").select(
        *GROUP, F.col("at").cast("timestamp").alias("valid_from"), F.col("valid_to").cast("timestamp"), "total"
    )
