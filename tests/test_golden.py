"""The whole chain on the hand-made ledger: consolidation to lookups."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.plans import analytics, ledger, star
from tests.golden import write_golden

D = Decimal


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, folder)
    return folder


def test_consolidation_keeps_zeros_and_drops_other_accounts(spark, golden):
    assert ledger.consolidate_expenses(spark, golden).count() == 10
    assert ledger.nonzero_expense_lines(spark, golden).count() == 9


def test_enrichment_flags(spark, golden):
    enriched = star.enrich_and_validate(spark, golden).collect()
    assert len(enriched) == 10
    invalid = sorted(r.operator_id for r in enriched if not r.cnpj_valid)
    assert invalid == [100002, 100002, 100002, 100002, 100003]


def test_operator_report(spark, golden):
    rows = [(r.legal_name, r.total, r.quarterly_mean, r.quarterly_stddev)
            for r in star.operator_report(spark, golden).collect()]
    assert rows == [
        ("BETA VIDA", D("6000.00"), D("2000.00"), 1000.0),
        ("ALFA SAÚDE", D("4900.00"), D("1633.33"), 776.75),
        ("DELTA ODONTO", D("700.00"), D("700.00"), 0.0),
        ("Reg. ANS 100003", D("500.00"), D("500.00"), 0.0),
    ]


def test_operator_dimension(spark, golden):
    ops = {r.operator_id: r for r in star.build_operators(spark, golden).collect()}
    assert sorted(ops) == [100001, 100002, 100003, 100004]
    assert (ops[100003].cnpj, ops[100003].modality, ops[100003].state) == ("N/D", "N/D", None)


def test_growth_state_and_mean(spark, golden):
    growth = {r.operator_id: round(r.growth_pct, 6) for r in analytics.top_growth(spark, golden).collect()}
    assert growth == {100001: 150.0, 100002: -50.0, 100003: -100.0}
    both = {r.operator_id for r in analytics.top_growth_both_ends(spark, golden).collect()}
    assert both == {100001, 100002}
    states = [(r.state, r.total, r.mean_per_operator) for r in analytics.expenses_by_state(spark, golden).collect()]
    assert states == [("RJ", D("6000.00"), 6000.0), ("SP", D("5600.00"), 2800.0)]
    above = [(r.operator_id, r.periods_above) for r in analytics.consistently_above_mean(spark, golden).collect()]
    assert above == [(100001, 2), (100002, 2)]


def test_overall_statistics(spark, golden):
    row = analytics.overall_statistics(spark, golden).first()
    assert row.total == D("12100.00") and row.mean == 1210.0
    assert [t.legal_name for t in row.top_5] == ["BETA VIDA", "ALFA SAÚDE", "DELTA ODONTO", "Reg. ANS 100003"]
