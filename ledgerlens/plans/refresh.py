"""The quarterly run: discover, consolidate, enrich, report and load the star schema.

Each stage writes its table below the run folder and reads its inputs
from the tables written before it, so every derived table is computed
once. Alongside the seven tables the run writes the rejected members,
the enrichment counts, the star schema's constraint audit and its
orphan facts. Stages are logged; a rerun, or a resume after a failure, skips
logged stages and replaces the output of the others, leaving the same
tables and counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import enrichment, registry, report, star
from ledgerlens.plans.ledger import read_consolidated, write_consolidation
from ledgerlens.plans.staging import StageLog, write_table
from ledgerlens.session import fresh_dir
from ledgerlens.sources import listings
from ledgerlens.sources.delimited import write_delimited
from ledgerlens.sources.tables import Tables

# Tables written by the run, in order; operators always before expenses.
STAGES = ("manifest", "consolidated", "registry", "enriched", "report", "operators", "expenses")

COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def run_quarterly_refresh(spark: SparkSession, data_dir: str, out_dir: str,
                          loaded_at: dt.datetime | None = None) -> DataFrame:
    """Run every stage not yet logged under `out_dir`; return (table_name, row_count) per table.

    Fails before the enrichment stage if the registry has no key column
    or no rows.
    """
    t = Tables(spark, data_dir)
    log = StageLog(spark, out_dir)
    done = log.done()
    path = {name: f"{out_dir}/{name}" for name in STAGES}
    read = spark.read.parquet
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)

    def stage(name: str, build, partition_by: tuple[str, ...] = (), dynamic: bool = False) -> None:
        if name in done:
            return
        done[name] = write_table(build(), path[name], partition_by, dynamic)
        log.record(name, done[name])

    stage("manifest", lambda: listings.discover_ledger_archives(t.listing_pages))
    if "consolidated" not in done:
        # Writes consolidated/ (partitioned by period) and rejects/, counting unparsable amounts.
        metrics = write_consolidation(t.ledger_members, t.ledger_lines, out_dir)
        done["consolidated"] = metrics["rows_written"]
        log.record("consolidated", done["consolidated"])
    stage("registry", lambda: registry.prepare_registry(t.registry_files, t.registry_rows))
    if "enriched" not in done:
        flagged = enrichment.enrich_with_flags(read_consolidated(spark, out_dir), read(path["registry"]))
        metrics = Observation("enrichment")
        observed = flagged.observe(
            metrics,
            F.count(F.lit(1)).alias("processed"),
            F.count_if(~F.col("matched")).alias("unmatched"),
            F.count_if(~F.col("cnpj_valid")).alias("invalid_cnpj"),
        )
        observed.select(*enrichment.ENRICHED_COLUMNS).write.mode("overwrite").parquet(path["enriched"])
        counts = metrics.get
        spark.createDataFrame([tuple(int(counts[c]) for c in ("processed", "unmatched", "invalid_cnpj"))],
                              "processed bigint, unmatched bigint, invalid_cnpj bigint").coalesce(1).write.mode(
            "overwrite").parquet(f"{out_dir}/enrichment_counts")
        done["enriched"] = int(counts["processed"])
        log.record("enriched", done["enriched"])
    if "report" not in done:
        operator_report = report.operator_report(read(path["enriched"]))
        write_delimited(operator_report, f"{out_dir}/report_text", report.REPORT_HEADERS)
    stage("report", lambda: report.operator_report(read(path["enriched"])))
    stage("operators", lambda: star.build_operators(read(path["enriched"])))
    stage("expenses", lambda: star.build_expenses(read_consolidated(spark, out_dir), loaded_at),
          ("year", "quarter"), dynamic=True)
    if "audit" not in done:
        operators, expenses = read(path["operators"]), read(path["expenses"])
        write_table(star.star_constraint_audit(operators, expenses), f"{out_dir}/audit")
        log.record("audit", write_table(star.orphan_expenses(expenses, operators), f"{out_dir}/orphans"))
    return spark.createDataFrame([(name, done[name]) for name in STAGES], COUNTS_SCHEMA)


def quarterly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly run into a new folder below the shared folder; rows written per table."""
    return run_quarterly_refresh(spark, data_dir, fresh_dir(spark, "refresh"))
