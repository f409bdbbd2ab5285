"""The monthly load with recalls, against the members that count in the end, and after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import incremental, star
from ledgerlens.plans.incremental import run_load_star_incremental
from ledgerlens.plans.staging import StageLog
from ledgerlens.session import fresh_dir
from ledgerlens.sources.tables import read_table


def _rows(df):
    return sorted(map(repr, df.select("member_id", "line_no", "operator_id", "period_label", "year", "quarter", "amount").collect()))


def _expected(spark, data_dir):
    """All expenses but those of member versions recalled at or after their publication."""
    recalls = {}
    for r in read_table(spark, data_dir, "ledger_recalls").collect():
        recalls.setdefault((r.archive_path, r.member_name), []).append(r.recalled_at)
    void = [m.member_id for m in read_table(spark, data_dir, "ledger_members").collect()
            if any(at >= m.published_at for at in recalls.get((m.archive_path, m.member_name), ()))]
    assert void
    return star.build_expenses(spark, data_dir).where(~F.col("member_id").isin(void))


def test_recalled_members_are_taken_back(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert _rows(incremental.load_star_with_recalls(spark, data_dir)) == _rows(_expected(spark, data_dir))


def test_resume_after_a_stop(spark, data_root, monkeypatch):
    data_dir, out = f"{data_root}/odd", fresh_dir(spark, "stopped-load")
    record = StageLog.record

    def stop_late(self, stage, count):
        if stage >= "2025":
            raise KeyboardInterrupt
        record(self, stage, count)

    monkeypatch.setattr(StageLog, "record", lambda self, stage, count: record(self, stage, count) if stage == "registry" else stop_late(self, stage, count))
    with pytest.raises(KeyboardInterrupt):
        run_load_star_incremental(spark, data_dir, out, with_recalls=True)
    monkeypatch.undo()
    assert 1 < len(StageLog(spark, out).done())
    resumed = _rows(run_load_star_incremental(spark, data_dir, out, with_recalls=True))
    assert resumed == _rows(_expected(spark, data_dir))
    operators = spark.read.parquet(f"{out}/operators")
    assert operators.count() == operators.select("operator_id").distinct().count()
    assert _rows(run_load_star_incremental(spark, data_dir, out, with_recalls=True)) == resumed


def test_many_new_months_take_no_more_jobs_than_a_few(spark):
    registry = spark.createDataFrame([(1, "00", "A", "B", "SP")], "operator_id int, cnpj string, legal_name string, modality string, state string")
    recalls = spark.createDataFrame([], incremental.RECALL_SCHEMA)
    status, jobs = spark.sparkContext.statusTracker(), {}
    for months in (2, 9):
        published = spark.range(1, months + 1).selectExpr(
            "id as member_id", "'2020/1T2020.zip' as archive_path", "'a.csv' as member_name", "make_timestamp(2020, cast(id as int), 2, 0, 0, 0) as published_at",
            "true as readable", "array('CD_CONTA_CONTABIL', 'VL_SALDO_FINAL') as header")
        lines = published.selectExpr(
            "member_id", "1 as line_no", "'1' as reg_ans", "'411' as cd_conta_contabil", "cast(null as string) as descricao",
            "cast(null as string) as vl_saldo_inicial", "cast(member_id as string) as vl_saldo_final", "cast(null as string) as extra_fields")
        out = fresh_dir(spark, "months")
        spark.sparkContext.setJobGroup(f"months-{months}", "")
        loaded = incremental.load_changes(spark, published, lines, registry, recalls, out)
        spark.sparkContext.setJobGroup("", "")
        jobs[months] = len(status.getJobIdsForGroup(f"months-{months}"))
        assert [(r.member_id, r.amount) for r in loaded.collect()] == [(months, months)]
        assert spark.read.parquet(f"{out}/expenses/rows").select("load").distinct().count() == months == len(StageLog(spark, out).done())
    assert jobs[9] == jobs[2]
