"""Ledger deliveries that arrive in several files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.session import fresh_dir
from ledgerlens.streaming import ledger
from ledgerlens.streaming.ledger import DELIVERY_SCHEMA, run_ledger_stream


def test_member_in_several_files_is_no_version_of_itself(spark):
    root, moment = fresh_dir(spark, "split-member"), dt.datetime(2024, 5, 1)
    member = (1, "2024/1T2024.zip", "1T2024.csv", ["REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL"], True, moment)
    for line_no in (2, 3):
        line = (line_no, None, "123456", "4111", None, None, "10,00", None)
        spark.createDataFrame([member + line], DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
    for files, out in ((1, "one-by-one"), (None, "together")):
        stream = run_ledger_stream(spark, f"{root}/source", f"{root}/{out}", f"{root}/{out}-progress", True, files)
        assert sorted(r.line_no for r in stream.consolidated().collect()) == [2, 3]
        assert [r.lines for r in stream.operator_quarter_totals().collect()] == [2]
        assert stream.table("rejects").count() == 0
        assert stream.table("versions").select("batch_id").distinct().count() == (2 if files else 1)


def test_lines_of_one_large_file_are_shared_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(ledger, "LINES_PER_TASK", 100)
    root, moment = fresh_dir(spark, "large-file"), dt.datetime(2024, 5, 1)
    line = (1, "2024/1T2024.zip", "1T2024.csv", ["REG_ANS", "CD_CONTA_CONTABIL", "VL_SALDO_FINAL"], True, moment, 2, None, "123456", "4111", None, None, "10,00", None)
    lines = spark.createDataFrame([line], DELIVERY_SCHEMA).withColumn("line_no", F.explode(F.sequence(F.lit(2), F.lit(1001))))
    lines.union(lines.where("line_no < 50")).coalesce(1).write.parquet(f"{root}/source")
    stream = run_ledger_stream(spark, f"{root}/source", f"{root}/out", f"{root}/progress")
    assert sorted(r.line_no for r in stream.consolidated().collect()) == list(range(2, 1002))
    assert len(stream.table("rows").inputFiles()) >= 8
