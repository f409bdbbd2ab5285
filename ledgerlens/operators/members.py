"""Ledger archive members: which count, which are rejected and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import archive_period
from ledgerlens.functions.text import normalize_name

# Canonical ledger columns, in the order the regulator publishes them.
CANONICAL_COLUMNS = ("DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL")
REQUIRED_COLUMNS = ("CD_CONTA_CONTABIL", "VL_SALDO_FINAL")
DELIMITED_SUFFIXES = (".csv", ".txt")


def normalized_header(header):
    """Header names trimmed and upper-cased, in file order."""
    return F.transform(header, normalize_name)


def superseded_flag(members: DataFrame, *within: str) -> DataFrame:
    """Add `superseded`: a later version of the same archive member exists.

    Versions share archive_path and member_name, and the columns named in
    `within`; the latest published_at wins, ties going to the larger
    member_id. The window is partitioned by member identity, so each group
    holds only that member's versions.
    """
    versions = Window.partitionBy("archive_path", "member_name", *within).orderBy(
        F.col("published_at").desc(), F.col("member_id").desc()
    )
    return members.withColumn("superseded", F.row_number().over(versions) > 1)


def member_status(members: DataFrame, *within: str) -> DataFrame:
    """Every member with its period, normalised header and first rejection reason.

    reason is null for counted members; otherwise 'unreadable',
    'not delimited', 'superseded' or 'missing column', the first that applies.
    Columns named in `within` are kept; versions are compared inside them.
    """
    norm = normalized_header(F.col("header"))
    lower_name = F.lower(F.col("member_name"))
    delimited = F.lit(False)
    for suffix in DELIMITED_SUFFIXES:
        delimited = delimited | lower_name.endswith(suffix)
    has_required = F.lit(True)
    for name in REQUIRED_COLUMNS:
        has_required = has_required & F.coalesce(F.array_contains(norm, name), F.lit(False))
    flagged = superseded_flag(members, *within)
    return flagged.select(
        *within,
        "member_id",
        "archive_path",
        "member_name",
        "published_at",
        *[c.alias(n) for n, c in archive_period(F.col("archive_path")).items()],
        norm.alias("norm_header"),
        F.coalesce(F.array_contains(norm, "DESCRICAO"), F.lit(False)).alias("has_description"),
        F.when(~F.col("readable"), F.lit("unreadable"))
        .when(~delimited, F.lit("not delimited"))
        .when(F.col("superseded"), F.lit("superseded"))
        .when(~has_required, F.lit("missing column"))
        .alias("reason"),
    )


def counted_members(members: DataFrame, *within: str) -> DataFrame:
    """Members whose lines take part in consolidation; for `within`, see `member_status`."""
    return member_status(members, *within).where(F.col("reason").isNull()).drop("reason")


def ingest_rejects(members: DataFrame) -> DataFrame:
    """Members that contribute nothing, with the first reason that applies."""
    return (
        member_status(members)
        .where(F.col("reason").isNotNull())
        .select("member_id", "archive_path", "member_name", "reason")
    )


def member_periods(members: DataFrame) -> DataFrame:
    """Each member stamped with the year, quarter and label of its archive."""
    period = archive_period(F.col("archive_path"))
    return members.select(
        "member_id",
        period["year"].alias("year"),
        period["quarter"].alias("quarter"),
        period["period_label"].alias("period_label"),
        (period["year"] * 10 + period["quarter"]).alias("period_key"),
    )


def member_header_audit(members: DataFrame) -> DataFrame:
    """Distinct normalised headers, how many members use each and what they lack."""
    canonical = F.array(*[F.lit(c) for c in CANONICAL_COLUMNS])
    grouped = (
        members.where(F.col("header").isNotNull())
        .groupBy(normalized_header(F.col("header")).alias("normalized_header"))
        .agg(F.count(F.lit(1)).alias("members"))
    )
    present_in_file_order = F.filter("normalized_header", lambda x: F.array_contains(canonical, x))
    present_in_canonical_order = F.filter(canonical, lambda x: F.array_contains(F.col("normalized_header"), x))
    return grouped.select(
        "normalized_header",
        "members",
        F.filter(canonical, lambda x: ~F.array_contains(F.col("normalized_header"), x)).alias("missing"),
        (present_in_file_order != present_in_canonical_order).alias("reordered"),
    )
