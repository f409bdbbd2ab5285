"""Jobs over stored directory listings: links, archive manifest and registry file choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import filings
from ledgerlens.sources import listings
from ledgerlens.sources.tables import Tables


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every stored listing page."""
    return listings.extract_links(Tables(spark, data_dir).listing_pages)


def classify_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link with its kind flags."""
    return listings.classify_links(Tables(spark, data_dir).listing_pages)


def discover_ledger_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of quarterly ledger archives."""
    return listings.discover_ledger_archives(Tables(spark, data_dir).listing_pages)


def archives_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed archives that were never loaded or must be fetched again, with the reason."""
    t = Tables(spark, data_dir)
    return filings.archives_to_fetch(listings.discover_ledger_archives(t.listing_pages), t.ledger_members, t.ledger_recalls)


def latest_periods(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n latest archived quarters, newest first."""
    return listings.latest_periods(discover_ledger_archives(spark, data_dir), n)


def pick_registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry file to download."""
    return listings.pick_registry_link(Tables(spark, data_dir).listing_pages)
