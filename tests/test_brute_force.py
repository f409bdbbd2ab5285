"""Jobs without a SQL statement, checked against plain-Python versions on the odd tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from ledgerlens.operators.registry import attributes_as_of_quarter
from ledgerlens.operators.star import OPERATOR_COLUMNS, build_operators
from ledgerlens.plans import analytics, registry, star
from ledgerlens.plans.model import LedgerModel

KEY_ALIASES = ("REGISTRO_OPERADORA", "REG_ANS", "CD_OPERADORA", "REGISTRO", "REGISTRO_ANS")
FIELDS = ("cnpj", "legal_name", "modality", "state")


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def _table(folder, name):
    return duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").fetchdf()


def _int_key(text):
    if text is None:
        return None
    t = text.strip(" \t\r\n\f\v")
    if t and (t.isdigit() or (t[0] in "+-" and t[1:].isdigit())):
        v = int(t)
        return v if -(2 ** 31) <= v < 2 ** 31 else None
    return None


def _digits(text):
    return None if text is None else "".join(ch for ch in text if ch.isdigit())


def _snapshots(folder):
    """Keyed registry files in publication order, each reduced to one row per operator."""
    files = _table(folder, "registry_files")
    rows = _table(folder, "registry_rows")
    keyed = []
    for f in files.itertuples():
        names = [h.strip().upper() for h in f.header]
        if any(a in names for a in KEY_ALIASES):
            keyed.append(f)
    keyed.sort(key=lambda f: (f.published_at, f.file_id))
    snaps = []
    for f in keyed:
        best = {}
        for r in rows[rows.file_id == f.file_id].itertuples():
            op = _int_key(r.reg_key)
            if op is None:
                continue
            if op not in best or r.line_no < best[op][0]:
                name = None if r.razao_social is None else r.razao_social.strip(" \t\r\n\f\v")
                best[op] = (r.line_no, (_digits(r.cnpj), name, r.modalidade, r.uf))
        snaps.append((f.file_id, f.published_at, {op: v for op, (_, v) in best.items()}))
    return snaps


def _norm(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def test_registry_history(spark, odd):
    snaps = _snapshots(odd)
    expected = set()
    operators = {op for _, _, s in snaps for op in s}
    for op in operators:
        i = 0
        while i < len(snaps):
            if op not in snaps[i][2]:
                i += 1
                continue
            version = tuple(map(_norm, snaps[i][2][op]))
            j = i
            while j + 1 < len(snaps) and op in snaps[j + 1][2] and tuple(map(_norm, snaps[j + 1][2][op])) == version:
                j += 1
            valid_to = snaps[j + 1][1].to_pydatetime() if j + 1 < len(snaps) else None
            expected.add((op, snaps[i][1].to_pydatetime(), valid_to, *version, valid_to is None))
            i = j + 1
    got = {tuple(r) for r in registry.registry_history(spark, odd).collect()}
    assert got == expected


def test_registry_file_changes(spark, odd):
    snaps = _snapshots(odd)
    expected = set()
    for (_, _, old), (file_id, _, new) in zip(snaps, snaps[1:]):
        for op in set(old) | set(new):
            if op not in old:
                expected.add((file_id, op, "added", ()))
            elif op not in new:
                expected.add((file_id, op, "removed", ()))
            else:
                a, b = tuple(map(_norm, old[op])), tuple(map(_norm, new[op]))
                changed = tuple(f for f, x, y in zip(FIELDS, a, b) if x != y)
                if changed:
                    expected.add((file_id, op, "changed", changed))
    got = {(r.file_id, r.operator_id, r.change, tuple(r.changed_fields))
           for r in registry.registry_file_changes(spark, odd).collect()}
    assert got == expected


def test_operator_identity_groups(spark, odd):
    files = _table(odd, "registry_files")
    keyed = {f.file_id for f in files.itertuples()
             if any(a in [h.strip().upper() for h in f.header] for a in KEY_ALIASES)}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ops = set()
    for r in _table(odd, "registry_rows").itertuples():
        op, d = _int_key(r.reg_key), _digits(r.cnpj)
        if r.file_id in keyed and op is not None and d:
            ops.add(op)
            parent[find(("op", op))] = find(("id", d))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = set()
    for nodes in members.values():
        group_ops = sorted(v for kind, v in nodes if kind == "op")
        n_ids = sum(1 for kind, _ in nodes if kind == "id")
        for op in group_ops:
            expected.add((op, group_ops[0], len(group_ops), n_ids))
    got = {tuple(r) for r in registry.operator_identity_groups(spark, odd).collect()}
    assert got == expected


def test_approx_amount_quantiles_within_rank_error(spark, odd):
    amounts = defaultdict(list)
    for r in star.build_expenses(spark, odd).where("amount is not null").select("year", "quarter", "amount").collect():
        amounts[(r.year, r.quarter)].append(r.amount)
    rows = analytics.approx_amount_quantiles(spark, odd).collect()
    assert {(r.year, r.quarter) for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[(r.year, r.quarter)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, odd):
    exact = {r.state: r.operators for r in analytics.state_totals_all(spark, odd).collect()}
    got = {r.state: r.approx_operators for r in analytics.approx_distinct_operators_by_state(spark, odd).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_approx_heavy_operators_bounds(spark, odd):
    counts = defaultdict(int)
    for r in star.build_expenses(spark, odd).select("operator_id").collect():
        counts[r.operator_id] += 1
    n = sum(counts.values())
    got = {r.operator_id: r.approx_lines for r in analytics.approx_heavy_operators(spark, odd).collect()}
    assert {op for op, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert all(counts[op] >= 0.01 * n and abs(got[op] - counts[op]) <= 0.005 * n for op in got)


def _format(value):
    d = Decimal(str(value)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)
    text = f"{abs(d):,.3f}"
    if text.endswith("0"):
        text = text[:-1]
    text = text.replace(",", "_").replace(".", ",").replace("_", ".")
    return ("-" if d < 0 else "") + text


def test_format_report_br(spark, odd):
    report = {(r.legal_name, r.state, r.cnpj): r for r in star.operator_report(spark, odd).collect()}
    for r in star.format_report_br(spark, odd).collect():
        source = report[(r.legal_name, r.state, r.cnpj)]
        assert r.total_text == _format(source.total)
        assert r.mean_text == _format(source.quarterly_mean)
        assert r.stddev_text == _format(source.quarterly_stddev)
        assert r.label == "R$ " + r.total_text


def test_fact_ids_are_stable_and_unique(spark, odd):
    rows = star.build_expenses(spark, odd).collect()
    assert len({r.expense_id for r in rows}) == len(rows)
    assert all(r.expense_id == (r.member_id << 32) + r.line_no for r in rows)
    assert len({r.loaded_at for r in rows}) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_registry_attributes_equal_the_dimension(spark, data_root, folder):
    """Attributes attached from the registry, the registered dimension, and the dimension built
    from the first enriched line of each operator are the same rows."""
    m = LedgerModel(spark, f"{data_root}/{folder}")
    ids = m.expenses.select("operator_id").distinct()
    attached = sorted(map(tuple, m.operator_attributes.attach(ids, OPERATOR_COLUMNS[1:]).collect()))
    assert attached == sorted(map(tuple, m.operators.collect()))
    assert attached == sorted(map(tuple, build_operators(m.enriched).collect()))


def test_expenses_take_the_attributes_of_their_time(spark):
    # Made-up snapshots: operator 1 is renamed, 2 appears late, 3 is never listed; the file without a key does not count.
    files = spark.createDataFrame(
        [(1, dt.datetime(2023, 5, 1), ["REGISTRO_ANS"]), (2, dt.datetime(2024, 1, 1), ["REGISTRO_ANS"]), (3, dt.datetime(2024, 1, 1), ["REGISTRO_ANS"]), (4, dt.datetime(2023, 6, 1), ["X"])],
        "file_id bigint, published_at timestamp, header array<string>")
    rows = spark.createDataFrame(
        [(1, 1, "1", "old"), (2, 1, "1", "new"), (3, 1, "1", "newest"), (3, 2, "2", "late"), (2, 2, "2", "first"), (4, 1, "3", "no key")],
        "file_id bigint, line_no int, reg_key string, razao_social string").selectExpr("*", "null cnpj", "null modalidade", "'SP' uf")
    totals = spark.createDataFrame([(1, 2022, 4), (1, 2023, 4), (1, 2024, 1), (2, 2023, 1), (3, 2024, 1)], "operator_id int, year int, quarter int")
    got = {tuple(r)[:3]: (r.file_id, r.legal_name) for r in attributes_as_of_quarter(totals, files, rows).collect()}
    assert got == {
        (1, 2022, 4): (1, "old"), (1, 2023, 4): (1, "old"), (1, 2024, 1): (3, "newest"),
        (2, 2023, 1): (3, "late"), (3, 2024, 1): (None, None)}
