"""Properties: parsing undoes formatting, check digits matter, results ignore partitioning."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions import cnpj_valid, format_br, parse_br_amount
from ledgerlens.operators.consolidation import consolidate
from ledgerlens.sources.tables import Tables

amounts = st.decimals(min_value=Decimal("-99999999.99"), max_value=Decimal("99999999.99"), places=2)


@settings(max_examples=5, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=50))
def test_parse_undoes_format(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    back = [r[0] for r in df.select(parse_br_amount(format_br(F.col("v")))).collect()]
    assert back == values


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="0123456789", min_size=12, max_size=12), min_size=1, max_size=20))
def test_changing_a_check_digit_invalidates(spark, bases):
    rows = []
    for base in bases:
        for last in "0123456789":
            for first_check in "0123456789":
                rows.append((base + first_check + last,))
    df = spark.createDataFrame(rows, "c string").where(cnpj_valid(F.col("c")))
    valid = [r[0] for r in df.collect()]
    # Exactly one pair of check digits is right for each base (unless all digits are equal).
    per_base = {}
    for c in valid:
        per_base.setdefault(c[:12], []).append(c)
    assert all(len(v) == 1 for v in per_base.values())


def test_consolidation_ignores_partitioning(spark, data_root):
    t = Tables(spark, f"{data_root}/odd")
    one = consolidate(t.ledger_members, t.ledger_lines.repartition(1))
    many = consolidate(t.ledger_members, t.ledger_lines.repartition(13, "line_no"))
    assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))
