"""Incremental load of the star schema by months of publications and recalls.

1. The lines of all members that arrived since the last run are consolidated
   in one pass over the ledger and kept in `member_rows/`, by month and period.
2. For every month, each period that a publication or recall touches is
   rebuilt from the stored rows of the members that count by then, and
   replaced as a whole, also by nothing. All months that are new go through
   one pass, each as a load of its own; of a period, the latest one holds.
3. Operators with expenses that are not yet in the dimension are appended
   to it, dimension before facts. They stay, even without expenses.

A member counts if it is the newest version published so far and has not been
recalled since. A recall voids all versions published up to then for good; a
later version counts again. Applied months are logged: a rerun or a resume
skips them, and months cut short are redone with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.periods import archive_period
from ledgerlens.operators import consolidation, members, registry, star
from ledgerlens.plans.staging import PeriodTable, StageLog, read_or_none, write_table
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import Tables

FACT_SCHEMA = "member_id bigint, line_no int, operator_id int, period_label string, year int, quarter int, amount decimal(18,2)"
RECALL_SCHEMA = "recall_id bigint, archive_path string, member_name string, recalled_at timestamp"


def _month(moment: str):
    return F.date_format(moment, "yyyy-MM")


def _in_periods(periods: list[tuple[int, int]]):
    test = F.lit(False)
    for year, quarter in periods:
        test = test | ((F.col("year") == year) & (F.col("quarter") == quarter))
    return test


def members_counting(members_df: DataFrame, recalls: DataFrame, changes: DataFrame) -> DataFrame:
    """(load, member_id): for each month and period of `changes`, the members whose lines count once that month is applied."""
    period = archive_period(F.col("archive_path"))
    dated = members_df.select("*", period["year"].alias("year"), period["quarter"].alias("quarter"))
    published = dated.join(changes, ["year", "quarter"]).where(_month("published_at") <= F.col("load")).drop("year", "quarter")
    same = (F.col("r.archive_path") == F.col("m.archive_path")) & (F.col("r.member_name") == F.col("m.member_name"))
    void = same & (F.col("recalled_at") >= F.col("published_at")) & (_month("recalled_at") <= F.col("load"))
    return members.counted_members(published, "load").alias("m").join(recalls.alias("r"), void, "left_anti").select("load", "member_id")


def changes_by_month(members_df: DataFrame, recalls: DataFrame) -> dict[str, list[tuple[int, int]]]:
    """The periods that each month's publications and recalls touch, months in order.

    Small: one entry per archive and month with news about it.
    """
    news = members_df.select(_month("published_at").alias("month"), "archive_path").union(recalls.select(_month("recalled_at"), "archive_path"))
    period = archive_period(F.col("archive_path"))
    touched: dict[str, list[tuple[int, int]]] = {}
    for row in news.select("month", period["year"].alias("year"), period["quarter"].alias("quarter")).distinct().orderBy("month", "year", "quarter").collect():
        touched.setdefault(row["month"], []).extend([(row["year"], row["quarter"])] if row["year"] and row["quarter"] else [])
    return touched


def load_changes(
    spark: SparkSession, members_df: DataFrame, lines: DataFrame, prepared: DataFrame, recalls: DataFrame, out_dir: str, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Apply every month not yet logged under `out_dir`; return the final expense table."""
    log = StageLog(spark, out_dir)
    applied = log.done()
    touched = {month: periods for month, periods in changes_by_month(members_df, recalls).items() if month not in applied}
    expenses = PeriodTable(spark, f"{out_dir}/expenses")
    rows_path, operators_path = f"{out_dir}/member_rows", f"{out_dir}/operators"
    if touched:
        # Under names of their own, all versions of a member are consolidated, superseded ones too.
        arriving = members_df.where(_month("published_at").isin(*touched)).withColumn("member_name", F.concat_ws("/", "member_id", "member_name"))
        months = arriving.select("member_id", _month("published_at").alias("month"))
        rows = consolidation.consolidate(arriving, lines).drop("cnpj", "legal_name").join(months, "member_id")
        write_table(rows, rows_path, ("month", "year", "quarter"), dynamic=True)
    stored, news = read_or_none(spark, rows_path), [(month, *period) for month, periods in touched.items() for period in periods]
    if stored is not None and news:
        changes = spark.createDataFrame(news, "load string, year int, quarter int")
        lines_of_periods = star.build_expenses(stored.where(_in_periods(sorted({(year, quarter) for _, year, quarter in news}))), loaded_at)
        facts = lines_of_periods.join(F.broadcast(members_counting(members_df, recalls, changes)), "member_id")
        ids, existing = facts.select("operator_id").distinct(), read_or_none(spark, operators_path)
        if existing is not None:
            ids = ids.join(existing.select("operator_id"), "operator_id", "left_anti")
        star.operators_from_ids(ids, prepared).write.mode("append").parquet(operators_path)
        expenses.replace_in_order(facts, changes)
    for month in touched:
        log.record(month, 0)
    final = expenses.read()
    empty = spark.createDataFrame([], FACT_SCHEMA)
    return empty if final is None else final.select(*empty.columns)


def run_load_star_incremental(
    spark: SparkSession, data_dir: str, out_dir: str, loaded_at: dt.datetime | None = None, with_recalls: bool = False
) -> DataFrame:
    """Bring the star schema below `out_dir` up to date with the raw tables; return the expense table."""
    t = Tables(spark, data_dir)
    log = StageLog(spark, out_dir)
    if "registry" not in log.done():
        log.record("registry", write_table(registry.prepare_registry(t.registry_files, t.registry_rows), f"{out_dir}/registry"))
    recalls = t.ledger_recalls if with_recalls else spark.createDataFrame([], RECALL_SCHEMA)
    return load_changes(spark, t.ledger_members, t.ledger_lines, spark.read.parquet(f"{out_dir}/registry"), recalls, out_dir, loaded_at)


def load_star_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly load into a new folder below the shared folder, recalls left aside; the final expense table."""
    return run_load_star_incremental(spark, data_dir, fresh_dir(spark, "star_incremental"))


def load_star_with_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly load with recalled members taken back, so that periods may end up empty; the final expense table."""
    return run_load_star_incremental(spark, data_dir, fresh_dir(spark, "star_recalls"), with_recalls=True)
