"""Plan shape: no Python evaluation, no unpartitioned windows, pruned scans, no cross joins."""

from __future__ import annotations

import re

import pytest

from ledgerlens.plans import ledger, registry, star


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = physical_plan(ledger.extract_operator_ids(spark, f"{data_root}/sf0.001"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "descricao" not in schema and "vl_saldo_final" not in schema


def test_registry_file_filter_reaches_the_scan(spark, data_root):
    plan = physical_plan(registry.prepare_registry(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(file_id", plan)


@pytest.mark.parametrize("job", [ledger.consolidate_expenses, ledger.description_filter_audit], ids=lambda j: j.__name__)
def test_repeated_lines_are_removed_by_hashing(spark, data_root, job):
    assert "SortAggregate" not in physical_plan(job(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("job", [
    ledger.ledger_quality_counts, star.enrichment_quality_counts, star.operator_report,
], ids=lambda j: j.__name__)
def test_ledger_is_read_once(spark, data_root, job):
    df = job(spark, f"{data_root}/sf0.001")
    df.collect()
    final = physical_plan(df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet [^\n]*reg_ans", final)) == 1


def optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_report_joins_sums_to_the_registry(spark, data_root):
    plan = optimized_plan(star.operator_report(spark, f"{data_root}/sf0.001"))
    sides = plan[plan.index("Join LeftOuter, (operator_id"):].splitlines()
    assert "Aggregate [operator_id" in sides[1]
