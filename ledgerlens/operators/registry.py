"""Operator registry snapshots: key detection, preparation and history.

Registry files are snapshots of the regulator's list of active operators,
one per publication. The file list is small metadata (one row per
published file); registry rows grow with the number of operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cnpj import cnpj_digits, cnpj_valid
from ledgerlens.functions.keys import clean_state, strict_int
from ledgerlens.functions.periods import next_quarter_start
from ledgerlens.functions.text import normalize_name, strip_ws

# Header names that may hold the operator number, in order of preference.
KEY_ALIASES = ("REGISTRO_OPERADORA", "REG_ANS", "CD_OPERADORA", "REGISTRO", "REGISTRO_ANS")

REGISTRY_COLUMNS = ("operator_id", "cnpj", "legal_name", "modality", "state")
VERSION_COLUMNS = ("cnpj", "legal_name", "modality", "state")


class RegistryError(ValueError):
    """The registry cannot be prepared: no key column, or no rows."""


def with_key_alias(files: DataFrame) -> DataFrame:
    """Add key_header (first alias present after trim and upper-case) and key_position (1-based)."""
    norm = F.transform("header", normalize_name)
    key_header = F.coalesce(*[F.when(F.array_contains(norm, a), F.lit(a)) for a in KEY_ALIASES])
    return files.withColumn("key_header", key_header).withColumn(
        "key_position", F.when(key_header.isNotNull(), F.array_position(norm, key_header).cast("int"))
    )


def registry_key_alias(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per registry file: where its key column is, and how many rows it has."""
    counts = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        with_key_alias(files)
        .join(counts, "file_id", "left")
        .select(
            "file_id",
            "file_name",
            "key_header",
            "key_position",
            F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        )
    )


def registry_key(reg_key) -> F.Column:
    """The operator number of a registry line: the key trimmed (tabs included), as int."""
    return strict_int(reg_key)


def reduce_snapshot(rows: DataFrame, trim_name: bool = False) -> DataFrame:
    """One row per (file_id, operator_id): the line with the smallest line_no.

    cnpj keeps its digits only; name, modality and state are kept as they
    are (the name trimmed when `trim_name`). min_by aggregates partially on
    each partition, so a key repeated many times does not gather in one task.
    """
    keyed = rows.select(
        "file_id",
        "line_no",
        registry_key(F.col("reg_key")).alias("operator_id"),
        F.struct(
            cnpj_digits(F.col("cnpj")).alias("cnpj"),
            (strip_ws(F.col("razao_social")) if trim_name else F.col("razao_social")).alias("legal_name"),
            F.col("modalidade").alias("modality"),
            F.col("uf").alias("state"),
        ).alias("attrs"),
    ).where(F.col("operator_id").isNotNull())
    return keyed.groupBy("file_id", "operator_id").agg(F.min_by("attrs", "line_no").alias("attrs")).select(
        "file_id", "operator_id", *[F.col(f"attrs.{c}").alias(c) for c in VERSION_COLUMNS]
    )


def choose_registry_file(files: DataFrame) -> dict:
    """The newest registry file: the greatest '.csv' name. Fails without a key column.

    Returns the chosen file's metadata row as a dict; this is one row of
    file metadata, not registry data.
    """
    chosen = (
        with_key_alias(files)
        .where(F.lower(F.col("file_name")).endswith(".csv"))
        .orderBy(F.col("file_name").desc())
        .select("file_id", "file_name", "header", "key_header")
        .first()
    )
    if chosen is None:
        raise RegistryError("no '.csv' registry file is listed")
    if chosen["key_header"] is None:
        raise RegistryError(
            f"registry file {chosen['file_name']} has no key column among {', '.join(KEY_ALIASES)}; "
            f"its columns are: {', '.join(chosen['header'])}"
        )
    return chosen.asDict()


def prepare_registry(files: DataFrame, rows: DataFrame) -> DataFrame:
    """One clean row per operator number from the newest registry file.

    Fails when that file has no key column or no rows. The file filter is
    a literal, so it reaches the Parquet scan of the registry rows.
    """
    chosen = choose_registry_file(files)
    file_rows = rows.where(F.col("file_id") == F.lit(chosen["file_id"]))
    if file_rows.limit(1).count() == 0:
        raise RegistryError(f"registry file {chosen['file_name']} has no rows")
    return reduce_snapshot(file_rows).select(*REGISTRY_COLUMNS)


def validate_registry_cnpj(rows: DataFrame) -> DataFrame:
    """Every registry line with its tax-id digits and check-digit verdict."""
    return rows.select("file_id", "line_no", cnpj_digits(F.col("cnpj")).alias("cnpj_digits"),
                       cnpj_valid(F.col("cnpj")).alias("cnpj_valid"))


def clean_registry_states(rows: DataFrame) -> DataFrame:
    """Every registry line with its state stored the loader's way."""
    return rows.select("file_id", "line_no", clean_state(F.col("uf")).alias("state"))


def duplicate_registry_keys(rows: DataFrame) -> DataFrame:
    """Operator numbers on two or more lines of one file, and how many variants they show."""
    keyed = rows.select(
        "file_id", "line_no", registry_key(F.col("reg_key")).alias("operator_id"),
        F.struct("razao_social", "cnpj", "uf").alias("variant"),
    ).where(F.col("operator_id").isNotNull())
    return (
        keyed.groupBy("file_id", "operator_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.count_distinct("variant").alias("variants"),
        )
        .where(F.col("lines") >= 2)
    )


def namesake_operators(registry: DataFrame) -> DataFrame:
    """Names shared by several tax ids in one state (compared exactly)."""
    return (
        registry.where(F.col("legal_name").isNotNull())
        .groupBy("legal_name", "state")
        .agg(
            F.sort_array(F.collect_set("cnpj")).alias("cnpjs"),
            F.count_distinct("operator_id").alias("operators"),
        )
        .where(F.size("cnpjs") >= 2)
    )


def keyed_snapshots(files: DataFrame) -> DataFrame:
    """Registry files that have a key column, numbered in publication order.

    Numbering runs over file metadata only: one row per published file.
    """
    keyed = with_key_alias(files).where(F.col("key_header").isNotNull())
    ordered = keyed.agg(F.sort_array(F.collect_list(F.struct("published_at", "file_id"))).alias("s"))
    return ordered.select(F.posexplode("s").alias("i", "f")).select(
        F.col("f.file_id").alias("file_id"),
        F.col("f.published_at").alias("published_at"),
        (F.col("i") + 1).cast("int").alias("snapshot"),
    )


def snapshot_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Reduced rows of every keyed snapshot, with its number and publication time."""
    snaps = keyed_snapshots(files)
    return reduce_snapshot(rows.join(snaps.select("file_id"), "file_id", "left_semi"), trim_name=True).join(
        snaps, "file_id"
    )


def registry_latest_known(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Each operator ever listed, with attributes from the newest keyed file that lists it."""
    snaps = keyed_snapshots(files)
    reduced = reduce_snapshot(rows.join(snaps.select("file_id"), "file_id", "left_semi")).join(snaps, "file_id")
    latest = reduced.groupBy("operator_id").agg(
        F.max_by(F.struct("cnpj", "legal_name", "modality", "state", "file_id", "snapshot"), "snapshot").alias("v")
    )
    newest = snaps.agg(F.max("snapshot")).scalar()
    return latest.select(
        "operator_id",
        *[F.col(f"v.{c}").alias(c) for c in ("cnpj", "legal_name", "modality", "state", "file_id")],
        (F.col("v.snapshot") == newest).alias("active"),
    )


def attributes_as_of_quarter(totals: DataFrame, files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add to rows of (operator_id, year, quarter) the attributes that the registry gave at that time.

    Taken is the latest snapshot that lists the operator and was published
    before the next quarter began, else the earliest later one; of files
    published together, the one with the larger file_id.
    An operator that no snapshot lists keeps its rows, with nulls.
    """
    snaps = keyed_snapshots(files)
    listed = reduce_snapshot(rows.join(snaps.select("file_id"), "file_id", "left_semi")).join(snaps, "file_id")
    version = F.struct("published_at", "file_id", *VERSION_COLUMNS)
    versions = listed.groupBy("operator_id").agg(F.collect_list(version).alias("versions"))  # one per snapshot at most

    def preference(v):
        known = F.coalesce(v.published_at < F.col("next_quarter").cast("timestamp"), F.lit(False))
        at = F.unix_micros(v.published_at.cast("timestamp"))
        return F.struct(known.alias("known"), F.when(known, at).otherwise(-at).alias("nearest"), v.file_id.alias("file_id"), v.alias("v"))

    dated = totals.join(versions, "operator_id", "left").withColumn("next_quarter", next_quarter_start(F.col("year"), F.col("quarter")))
    chosen = dated.withColumn("chosen", F.array_max(F.transform("versions", preference)))
    return chosen.select(*totals.columns, *(F.col(f"chosen.v.{c}").alias(c) for c in ("file_id", *VERSION_COLUMNS)))


def _version_changed(prefix_a: str, prefix_b: str):
    test = F.lit(False)
    for c in VERSION_COLUMNS:
        test = test | ~F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return test


def registry_history(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Slowly changing history of operator attributes with validity intervals.

    A run is a maximal stretch of consecutive snapshots listing the operator
    with an unchanged version. The window is partitioned by operator, so
    each group holds at most one row per snapshot.
    """
    snaps = keyed_snapshots(files)
    listed = snapshot_rows(files, rows)
    by_operator = Window.partitionBy("operator_id").orderBy("snapshot")
    prev = listed.select(
        "*",
        F.lag("snapshot").over(by_operator).alias("prev_snapshot"),
        *[F.lag(c).over(by_operator).alias(f"prev_{c}") for c in VERSION_COLUMNS],
    )
    starts = prev.withColumn(
        "starts",
        (F.col("prev_snapshot").isNull() | (F.col("prev_snapshot") != F.col("snapshot") - 1) | _version_changed("", "prev_")).cast("int"),
    ).withColumn("run", F.sum("starts").over(by_operator.rowsBetween(Window.unboundedPreceding, 0)))
    runs = starts.groupBy("operator_id", "run").agg(
        F.min_by(F.struct(*VERSION_COLUMNS, "published_at"), "snapshot").alias("first"),
        F.max("snapshot").alias("last_snapshot"),
    )
    ends = snaps.select(F.col("snapshot").alias("end_snapshot"), F.col("published_at").alias("valid_to"))
    return (
        runs.join(ends, F.col("end_snapshot") == F.col("last_snapshot") + 1, "left")
        .select(
            "operator_id",
            F.col("first.published_at").cast("timestamp").alias("valid_from"),
            F.col("valid_to").cast("timestamp").alias("valid_to"),
            *[F.col(f"first.{c}").alias(c) for c in VERSION_COLUMNS],
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def registry_file_changes(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Operators added, removed or changed between consecutive keyed snapshots."""
    snaps = keyed_snapshots(files)
    listed = snapshot_rows(files, rows).select("operator_id", "snapshot", *VERSION_COLUMNS)
    newer = listed.select("operator_id", "snapshot", *[F.col(c).alias(f"new_{c}") for c in VERSION_COLUMNS],
                          F.lit(True).alias("in_new"))
    older = listed.select("operator_id", (F.col("snapshot") + 1).alias("snapshot"),
                          *[F.col(c).alias(f"old_{c}") for c in VERSION_COLUMNS], F.lit(True).alias("in_old"))
    both = newer.join(older, ["operator_id", "snapshot"], "full_outer")
    changed_fields = F.filter(
        F.array(*[F.when(~F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in VERSION_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(_version_changed("new_", "old_"), F.lit("changed"))
    )
    last = snaps.agg(F.max("snapshot")).scalar()
    return (
        both.where((F.col("snapshot") > 1) & (F.col("snapshot") <= last))
        .withColumn("change", change)
        .where(F.col("change").isNotNull())
        .join(snaps.select("snapshot", "file_id"), "snapshot")
        .select(
            "file_id",
            "operator_id",
            "change",
            F.when(F.col("change") == "changed", changed_fields)
            .otherwise(F.array().cast("array<string>"))
            .alias("changed_fields"),
        )
    )



def apply_registry_snapshot(history: DataFrame | None, snapshot: DataFrame, published_at) -> DataFrame:
    """Upsert one reduced snapshot into a history of validity intervals.

    Current versions missing from the snapshot, or changed in it, are
    closed at `published_at`; changed and new operators get an open
    version from `published_at`. Unchanged operators keep their row.
    Applying the same snapshot again changes nothing, because its versions
    are then the current ones.
    """
    at = F.lit(published_at).cast("timestamp")
    opened = snapshot.select(
        "operator_id",
        at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        *VERSION_COLUMNS,
        F.lit(True).alias("is_current"),
    )
    if history is None:
        return opened
    columns = opened.columns
    current = history.where(F.col("is_current")).withColumn("in_history", F.lit(True))
    listed = snapshot.select(
        "operator_id", *[F.col(c).alias(f"new_{c}") for c in VERSION_COLUMNS], F.lit(True).alias("in_snapshot")
    )
    compared = current.join(listed, "operator_id", "full_outer").select(
        "*",
        (F.col("in_history").isNotNull() & F.col("in_snapshot").isNotNull() & ~_version_changed("", "new_")).alias(
            "same"
        ),
    )
    kept = compared.where(F.col("same")).select(*columns)
    closing = compared.where(F.col("in_history").isNotNull() & ~F.col("same")).select(
        "operator_id", "valid_from", at.alias("valid_to"), *VERSION_COLUMNS, F.lit(False).alias("is_current")
    )
    new_ids = compared.where(F.col("in_snapshot").isNotNull() & ~F.col("same")).select("operator_id")
    return (
        history.where(~F.col("is_current"))
        .select(*columns)
        .unionByName(kept)
        .unionByName(closing)
        .unionByName(opened.join(new_ids, "operator_id", "left_semi"))
    )
