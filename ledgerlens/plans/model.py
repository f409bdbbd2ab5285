"""The chain of derived tables of one data folder.

raw ledger -> consolidated -> (with the prepared registry) enriched ->
operators dimension and expense fact. Each step is a lazy DataFrame; a
query only pays for the steps it uses, and Catalyst prunes the columns
it does not read back to the Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.keys import leading_int
from ledgerlens.operators.consolidation import consolidate
from ledgerlens.operators.enrichment import ENRICHED_COLUMNS, enrich_with_flags
from ledgerlens.operators.registry import prepare_registry
from ledgerlens.operators.expenses import operator_period_totals
from ledgerlens.operators.search import has_tax_id
from ledgerlens.operators.star import RegistryAttributes, build_expenses, operators_from_ids
from ledgerlens.sources.tables import Tables


class LedgerModel:
    """Derived tables of the raw tables found in `base_dir`."""

    def __init__(self, spark: SparkSession, base_dir: str, loaded_at: dt.datetime | None = None):
        self.spark = spark
        self.tables = Tables(spark, base_dir)
        self.loaded_at = loaded_at

    @cached_property
    def consolidated(self) -> DataFrame:
        return consolidate(self.tables.ledger_members, self.tables.ledger_lines)

    def of_tax_id(self, cnpj: str) -> LedgerModel:
        """The same tables, derived only from the lines of operators with the tax id `cnpj`."""
        model = LedgerModel(self.spark, self.tables.base_dir, self.loaded_at)
        lines = self.tables.ledger_lines.where(has_tax_id(leading_int(F.col("reg_ans")), self.registry, cnpj))
        model.consolidated = consolidate(self.tables.ledger_members, lines)
        return model

    @cached_property
    def registry(self) -> DataFrame:
        return prepare_registry(self.tables.registry_files, self.tables.registry_rows)

    @cached_property
    def flagged(self) -> DataFrame:
        return enrich_with_flags(self.consolidated, self.registry)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.flagged.select(*ENRICHED_COLUMNS)

    @cached_property
    def operators(self) -> DataFrame:
        """The dimension, from the operator numbers of the fact side's per-period aggregate.

        Jobs that aggregate facts per operator and period then read the
        ledger once: the dimension and the fact side share that exchange.
        """
        ids = operator_period_totals(self.expenses).select("operator_id").distinct()
        return operators_from_ids(ids, self.registry)

    @cached_property
    def operator_attributes(self) -> RegistryAttributes:
        """What analytics attach to per-operator aggregates instead of joining the built dimension.

        Gives the same attributes as `operators` without a second pass over
        the ledger: the facts are read once, aggregated, then joined to the
        registry.
        """
        return RegistryAttributes(self.registry)

    @cached_property
    def expenses(self) -> DataFrame:
        return build_expenses(self.consolidated, self.loaded_at)
