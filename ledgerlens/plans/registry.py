"""Registry jobs: preparing the newest snapshot and following operators across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.cnpj import cnpj_digits
from ledgerlens.operators import registry
from ledgerlens.operators.graph import bipartite_components
from ledgerlens.plans.staging import StageLog, write_table
from ledgerlens.sources.tables import Tables


def prepare_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per operator number from the newest registry file."""
    t = Tables(spark, data_dir)
    return registry.prepare_registry(t.registry_files, t.registry_rows)


def registry_key_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alias holds the key in each registry file, and its row count."""
    t = Tables(spark, data_dir)
    return registry.registry_key_alias(t.registry_files, t.registry_rows)


def validate_registry_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-digit verdict for every registry line."""
    return registry.validate_registry_cnpj(Tables(spark, data_dir).registry_rows)


def clean_registry_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry states stored the loader's way."""
    return registry.clean_registry_states(Tables(spark, data_dir).registry_rows)


def duplicate_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator numbers repeated within one registry file."""
    return registry.duplicate_registry_keys(Tables(spark, data_dir).registry_rows)


def namesake_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several tax ids in one state of the prepared registry."""
    return registry.namesake_operators(prepare_registry(spark, data_dir))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of operator attributes across registry snapshots."""
    t = Tables(spark, data_dir)
    return registry.registry_history(t.registry_files, t.registry_rows)


def registry_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operators added, removed or changed by each snapshot."""
    t = Tables(spark, data_dir)
    return registry.registry_file_changes(t.registry_files, t.registry_rows)


def registry_latest_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operator ever listed, from the newest file that lists it."""
    t = Tables(spark, data_dir)
    return registry.registry_latest_known(t.registry_files, t.registry_rows)


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator numbers and tax ids linked transitively through any keyed registry file."""
    t = Tables(spark, data_dir)
    keyed = registry.with_key_alias(t.registry_files).where(F.col("key_header").isNotNull()).select("file_id")
    pairs = (
        t.registry_rows.join(keyed, "file_id", "left_semi")
        .select(registry.registry_key(F.col("reg_key")).alias("operator_id"),
                cnpj_digits(F.col("cnpj")).alias("digits"))
        .where(F.col("operator_id").isNotNull() & F.col("digits").isNotNull() & (F.length("digits") > 0))
        .distinct()
    )
    labels = bipartite_components(pairs, "operator_id", "digits")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    ids = pairs.join(labels, "operator_id").groupBy("label").agg(F.count_distinct("digits").alias("cnpjs"))
    return labels.join(sizes, "label").join(ids, "label").select(
        "operator_id", F.col("label").alias("group_id"), "group_size", "cnpjs"
    )


def run_registry_history(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Apply every keyed registry snapshot, in publication order, as an upsert into a history table.

    Each application writes a new version of the table (`history/v=N`),
    read back by the next one, and is logged; a rerun or a resume skips
    applied snapshots. Returns the latest version.
    """
    t = Tables(spark, data_dir)
    log = StageLog(spark, out_dir)
    applied = log.done()
    snaps = registry.keyed_snapshots(t.registry_files).orderBy("snapshot").collect()
    history = None
    for snap in snaps:
        path = f"{out_dir}/history/v={snap['snapshot']}"
        key = f"file_{snap['file_id']}"
        if key not in applied:
            rows = registry.reduce_snapshot(t.registry_rows.where(F.col("file_id") == snap["file_id"]), trim_name=True)
            updated = registry.apply_registry_snapshot(history, rows, snap["published_at"])
            log.record(key, write_table(updated, path))
        history = spark.read.parquet(path)
    if history is None:
        return registry.registry_history(t.registry_files, t.registry_rows)
    return history
