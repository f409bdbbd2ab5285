"""Lookups and pages: from the raw tables, and from tables bucketed by tax id."""

from __future__ import annotations

import re
import uuid

import pytest

from ledgerlens.operators.search import IDS_PER_RANGE, list_operators, search_candidates, search_matches
from ledgerlens.plans import lookup_tables, star
from ledgerlens.plans.model import LedgerModel


@pytest.fixture(scope="module")
def published(spark, data_root, tmp_path_factory):
    """A database published from the folder with odd rows."""
    database = f"lookups_{uuid.uuid4().hex}"
    model = LedgerModel(spark, f"{data_root}/odd")
    lookup_tables.publish_lookup_tables(model, database, str(tmp_path_factory.mktemp("lookups")), buckets=8)
    return database


def test_published_lookup_opens_one_bucket(spark, published, request):
    # Files of other buckets are left out either way, but plans name the chosen ones only with this setting off.
    setting = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    request.addfinalizer(lambda: spark.conf.unset(setting))
    spark.conf.set(setting, "false")
    for lookup in (lookup_tables.operator_detail, lookup_tables.expense_history):
        plan = lookup(spark, published, "11222333000181")._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SelectedBucketsCount: 1 out of 8", plan)


def test_published_tax_ids_cover_all_lines(spark, data_root):
    odd = f"{data_root}/odd"
    rows = {r.cnpj: (r.operators, r.lines) for r in lookup_tables.published_tax_ids(spark, odd).collect()}
    names = {o.operator_id: o.cnpj for o in star.build_operators(spark, odd).collect()}
    expected: dict[str, list[int]] = {}
    for cnpj in names.values():
        expected.setdefault(cnpj, [0, 0])[0] += 1
    for e in star.build_expenses(spark, odd).collect():
        expected[names[e.operator_id]][1] += 1
    assert rows == {cnpj: tuple(counts) for cnpj, counts in expected.items()}


def test_deep_pages_equal_slices_of_the_sorted_list(spark):
    # Numbers leave gaps, so that pages begin and end inside ranges and some ranges are empty.
    ids = [i * 7 for i in range(900)] + [50 * IDS_PER_RANGE + i for i in range(40)]
    operators = spark.createDataFrame(
        [(i, "N/D", None if i % 35 == 0 else f"Plano {i}", "N/D", "SP") for i in reversed(ids)],
        "operator_id int, cnpj string, legal_name string, modality string, state string")
    named = [i for i in sorted(ids) if i % 35]
    for page, limit in ((1, 10), (3, 250), (2, 700), (83, 9), (10**6, 10), (1, 0)):
        row = list_operators(operators, page, limit).first()
        assert [o.operator_id for o in row.data] == named[(page - 1) * limit : page * limit]
        assert (row.total, row.page, row.limit) == (len(named), page, limit)
    assert list_operators(operators.limit(0)).first().total == 0


def test_long_searches_meet_few_of_the_names_made_of_the_same_words(spark):
    words = ["glosa", "rede", "nota", "carteira", "repasse", "parcela"]
    names = [(i, " ".join(words[i // 6**k % 6] for k in range(4)) + " saúde") for i in range(6**4)]
    operators = spark.createDataFrame(names, "operator_id int, legal_name string")
    asked = [name.upper() for _, name in names[::20]] + ["glosa%saude", "nota nota nota nota s_u", "rede rede", "ed", "", "%", "glosa glosa glosa glosa glosa"]
    searches = spark.createDataFrame([(s,) for s in asked], "search string")
    expected = {(s, i) for s in asked for i, name in names if re.search(re.escape(s).lower().replace("%", ".*").replace("_", ".").replace("ú", "u"), name.replace("ú", "u"))}
    assert {(r.search, r.operator_id) for r in search_matches(searches, operators).collect()} == expected
    long = searches.where("length(search) >= 20 and search not like '%\\%%'")
    assert search_candidates(long, operators).count() <= 60 * long.count()
