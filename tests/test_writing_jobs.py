"""Jobs that write tables: the numbers they report and reruns that change nothing."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators.registry import apply_registry_snapshot
from ledgerlens.plans import exports, ledger, registry, star
from ledgerlens.session import fresh_dir


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_snapshot_upsert_is_idempotent(spark):
    # Made-up registry snapshots: operator 2 changes state, 3 disappears, 4 appears.
    schema = "operator_id int, cnpj string, legal_name string, modality string, state string"
    first = spark.createDataFrame([(1, "1", "A", "m", "SP"), (2, "2", "B", "m", "RJ"), (3, "3", "C", "m", None)], schema)
    second = spark.createDataFrame([(1, "1", "A", "m", "SP"), (2, "2", "B", "m", "MG"), (4, "4", "D", "m", "BA")], schema)
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    once = apply_registry_snapshot(apply_registry_snapshot(None, first, t1), second, t2)
    twice = apply_registry_snapshot(once, second, t2)
    assert _rows(once) == _rows(twice)
    by_key = {(r.operator_id, r.valid_from): r for r in once.collect()}
    assert by_key[(2, t1)].valid_to == t2 and by_key[(2, t2)].state == "MG" and by_key[(2, t2)].is_current
    assert by_key[(3, t1)].valid_to == t2 and not by_key[(3, t1)].is_current
    assert by_key[(1, t1)].is_current and (4, t2) in by_key


def test_history_job_equals_batch_history(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = fresh_dir(spark, "history-test")
    built = registry.run_registry_history(spark, data_dir, out)
    assert _rows(built) == _rows(registry.registry_history(spark, data_dir))
    assert _rows(registry.run_registry_history(spark, data_dir, out)) == _rows(built)


def test_consolidation_job_reports_its_counts(spark, data_root):
    data_dir = f"{data_root}/odd"
    full = ledger.consolidate_expenses(spark, data_dir)
    zeros = full.where(F.col("amount") == 0).count()
    unparsable = full.where(F.col("amount").isNull()).count()
    out = fresh_dir(spark, "consolidation-test")
    metrics = ledger.run_consolidation(spark, data_dir, out, drop_zeros=True)
    assert metrics == {"rows_written": full.count() - zeros, "unparsable_amounts": unparsable,
                       "zero_lines_removed": zeros}
    assert ledger.read_consolidated(spark, out).count() == full.count() - zeros
    assert spark.read.parquet(f"{out}/rejects").count() == ledger.ingest_rejects(spark, data_dir).count()


def test_fact_sheets_hold_every_operator_and_period(spark, data_root):
    odd = f"{data_root}/odd"
    sums = defaultdict(lambda: defaultdict(Decimal))
    for r in star.build_expenses(spark, odd).collect():
        sums[r.operator_id][(-r.year, -r.quarter, r.period_label)] += r.amount or 0

    def money(amount):
        return "R$ " + f"{amount:,.2f}".translate(str.maketrans(",.", ".,"))

    expected = []
    for r in star.build_operators(spark, odd).collect():
        periods = sums[r.operator_id]
        history = [(f"{label}/{-year}", money(periods[year, quarter, label])) for year, quarter, label in sorted(periods)]
        expected.append((*r, money(sum(periods.values())), history))
    got = [(*r[:-1], [tuple(entry) for entry in r.history]) for r in exports.operator_fact_sheets(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr) and got


def test_a_period_without_lines_is_emptied(spark):
    # Made-up members of two quarters; the second run finds the first quarter's only member unreadable.
    members = "member_id bigint, archive_path string, member_name string, header array<string>, readable boolean, published_at timestamp"
    header, day = ["CD_CONTA_CONTABIL", "VL_SALDO_FINAL", "REG_ANS"], dt.datetime(2024, 8, 1)
    lines = spark.createDataFrame(
        [(1, 2, None, "7", "41", None, None, "1,00", None), (2, 2, None, "7", "41", None, None, "2,00", None)],
        "member_id bigint, line_no int, data string, reg_ans string, cd_conta_contabil string, descricao string, "
        "vl_saldo_inicial string, vl_saldo_final string, extra_fields string")
    out = fresh_dir(spark, "emptied-test")
    for readable, left in ((True, [(2024, 1), (2024, 2)]), (False, [(2024, 2)]), (True, [(2024, 1), (2024, 2)])):
        listed = spark.createDataFrame([(1, "2024/1T2024.zip", "a.csv", header, readable, day), (2, "2024/2T2024.zip", "a.csv", header, True, day)], members)
        assert ledger.write_consolidation(listed, lines, out)["rows_written"] == len(left)
        assert sorted((r.year, r.quarter) for r in ledger.read_consolidated(spark, out).collect()) == left
