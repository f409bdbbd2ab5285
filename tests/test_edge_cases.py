"""Hand-made cases that once gave wrong or missing rows. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import zipfile

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import expenses, graph, search, star
from ledgerlens.plans import ledger
from ledgerlens.plans.incremental import run_load_star_incremental
from ledgerlens.sources import archives, delimited
from tests.golden import ARCHIVES, HEADER, write_golden


def test_a_chain_of_300_operators_is_one_group(spark):
    links = spark.createDataFrame([(i, f"id{j}") for i in range(300) for j in (i, i + 1)], "operator_id int, tax_id string")
    labels = graph.bipartite_components(links, "operator_id", "tax_id").collect()
    assert len(labels) == 300 and {r.label for r in labels} == {0}


def test_names_without_amounts_do_not_lead_the_ranking(spark):
    facts = spark.createDataFrame([(1, 2024, 1, None), (2, 2024, 1, 5)], "operator_id int, year int, quarter int, amount int").withColumn(
        "amount", F.col("amount").cast("decimal(18,2)"))
    operators = spark.createDataFrame([(1, None, "NO AMOUNTS", None, None), (2, None, "SPENDER", None, None)],
                                      "operator_id int, cnpj string, legal_name string, modality string, state string")
    assert [r.legal_name for r in expenses.overall_statistics(facts, operators).first().top_5] == ["SPENDER"]


def test_load_time_without_zone_is_utc(spark):
    lines = spark.createDataFrame([(1, 2, 3, "2024-Q1", 2024, 1, None)],
                                  "member_id bigint, line_no int, operator_id int, period_label string, year int, quarter int, amount decimal(18,2)")
    for given in (dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 9, tzinfo=dt.timezone(dt.timedelta(hours=-3)))):
        seconds = star.build_expenses(lines, given).select(F.unix_timestamp("loaded_at")).first()[0]
        assert seconds == dt.datetime(2025, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp()


def test_empty_text_and_null_survive_the_delimited_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([("a", "", None), ("", None, "x;y"), (None, 'q"', "")], "a string, b string, c string")
    delimited.write_delimited(rows, str(tmp_path / "out"))
    back = delimited.read_delimited(spark, str(tmp_path / "out"), rows.schema)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, rows.collect()))


def test_a_period_emptied_by_a_later_version_is_empty(spark, tmp_path):
    write_golden(spark, str(tmp_path / "raw"))
    members = spark.read.parquet(str(tmp_path / "raw/ledger_members.parquet"))
    later = spark.createDataFrame(
        [(99, ARCHIVES[2], ARCHIVES[2].split("/")[1].replace(".zip", "_DC.csv"), HEADER, False, dt.datetime(2025, 11, 1))], members.schema)
    later.write.mode("append").parquet(str(tmp_path / "raw/ledger_members.parquet"))
    loaded = run_load_star_incremental(spark, str(tmp_path / "raw"), str(tmp_path / "star"))
    assert {(r.year, r.quarter) for r in loaded.collect()} == {(2024, 4), (2025, 1)}
    assert loaded.count() == ledger.consolidate_expenses(spark, str(tmp_path / "raw")).where("operator_id is not null").count()


def test_upper_case_archives_and_huge_fields_are_read(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "2T2024.ZIP", "w") as archive:
        archive.writestr("good.csv", "REG_ANS;DESCRICAO\n1;" + "x" * 200_000 + "\n2;y\n")
    got = archives.read_ledger_archives(spark, str(tmp_path)).select("reg_ans", F.length("descricao").alias("n")).collect()
    assert sorted(map(tuple, got)) == [("1", 200_000), ("2", 1)]


@pytest.mark.parametrize("term, found", [("saude", [1]), ("", [1, 2, 3]), ("%", [1, 2, 3]), ("a_de", [1]), ("É", [2, 3]), ("b\\", [3]), ("zz", []), ("be%a", [2])])
def test_name_search_finds_the_same_as_a_scan(spark, term, found):
    names = spark.createDataFrame([(1, "ALFA SAÚDE"), (2, "BETA VIDA"), (3, "be b\\"), (4, None)], "operator_id int, legal_name string")
    if term == "É":
        found = [1, 2, 3]  # accents are folded, so it finds every name with an e
    asked = spark.createDataFrame([(term,)], "search string")
    assert sorted(r.operator_id for r in search.search_matches(asked, names).collect()) == found


def test_repeats_are_removed_by_hashing(spark, data_root):
    plan = ledger.consolidate_expenses(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan


def test_searches_meet_only_names_with_their_rarest_letters(spark):
    names = spark.createDataFrame([(i, f"Saúde Operadora {i}") for i in range(100, 200)], "operator_id int, legal_name string")
    asked = spark.createDataFrame([(f"saude operadora {i}",) for i in range(100, 200)] + [("saude coletiva",)], "search string")
    assert search.search_candidates(asked, names).count() <= 300
    assert search.search_matches(asked, names).count() == 100
