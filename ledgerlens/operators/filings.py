"""What is still missing from the ledger: operators that did not file, and archives to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.keys import leading_int
from ledgerlens.functions.periods import archive_period, next_quarter_start
from ledgerlens.operators.consolidation import lines_of_counted_members
from ledgerlens.operators.members import DELIMITED_SUFFIXES, superseded_flag
from ledgerlens.operators.registry import keyed_snapshots, reduce_snapshot


def missing_filings(members: DataFrame, lines: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Operators registered in a quarter of the ledger without a line there, and when they last filed before.

    Registered are the operators of the latest snapshot published before the
    next quarter began; quarters without such a snapshot give no rows.
    """
    filed = (
        lines_of_counted_members(members, lines, "reg_ans")
        .where("extra_fields is null")
        .groupBy(leading_int(F.col("reg_ans")).alias("operator_id"), "year", "quarter")
        .agg(F.count(F.lit(1)).alias("lines"))
    ).checkpoint()  # one row per operator and quarter, read twice below
    published = keyed_snapshots(files).agg(F.collect_list(F.struct("published_at", "file_id"))).scalar()
    ended = next_quarter_start(F.col("year"), F.col("quarter")).cast("timestamp")
    quarters = filed.select("year", "quarter").distinct().withColumn("published", published).withColumn("ended", ended)
    known = F.filter("published", lambda s: s.published_at < F.col("ended"))
    current = quarters.select("year", "quarter", F.array_max(known).getField("file_id").alias("file_id"))
    registered = reduce_snapshot(rows.join(current, "file_id", "left_semi")).join(current, "file_id").select(
        "operator_id", "year", "quarter", "legal_name", F.lit(True).alias("registered")
    )
    both = registered.join(filed.where("operator_id is not null"), ["operator_id", "year", "quarter"], "full")
    earlier = Window.partitionBy("operator_id").orderBy("year", "quarter").rowsBetween(Window.unboundedPreceding, -1)
    filing = F.when(F.col("lines").isNotNull(), F.struct("year", "quarter"))
    return both.withColumn("last", F.last(filing, ignorenulls=True).over(earlier)).where("registered and lines is null").select(
        "operator_id", "year", "quarter", "legal_name", F.col("last.year").alias("last_year"), F.col("last.quarter").alias("last_quarter")
    )


def archives_to_fetch(manifest: DataFrame, members: DataFrame, recalls: DataFrame) -> DataFrame:
    """Listed archives to download, with the first reason that applies.

    'not loaded': no delimited member is known; 'recalled': the latest version
    of a member was taken back; 'unreadable': it could not be decompressed.
    """
    name = F.lower(F.col("member_name"))
    delimited = name.endswith(DELIMITED_SUFFIXES[0])
    for suffix in DELIMITED_SUFFIXES[1:]:
        delimited = delimited | name.endswith(suffix)
    latest = superseded_flag(members.where(delimited)).where("not superseded")
    recalled = recalls.groupBy("archive_path", "member_name").agg(F.max("recalled_at").alias("recalled_at"))
    period = archive_period(F.col("archive_path"))
    loaded = (
        latest.join(recalled, ["archive_path", "member_name"], "left")
        .groupBy(period["year"].alias("year"), period["quarter"].alias("quarter"))
        .agg(
            F.coalesce(F.bool_or(F.col("recalled_at") >= F.col("published_at")), F.lit(False)).alias("recalled"),
            F.bool_or(~F.col("readable")).alias("unreadable"),
        )
    )
    reason = (
        F.when(F.col("unreadable").isNull(), F.lit("not loaded"))
        .when(F.col("recalled"), F.lit("recalled"))
        .when(F.col("unreadable"), F.lit("unreadable"))
    )
    return manifest.join(loaded, ["year", "quarter"], "left").select("year", "quarter", "period_label", "url", reason.alias("reason")).where(
        "reason is not null"
    )
