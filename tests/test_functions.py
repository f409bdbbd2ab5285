"""Scalar column functions on hand-picked vectors, including malformed input."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions import clean_state, cnpj_check_failure, cnpj_valid, format_br, leading_int, parse_br_amount
from ledgerlens.functions.text import like_contains


def column_values(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_parse_br_amount(spark):
    values = ["1.234,56", "-0,5", " 12,30 ", "abc", "", None, "N/D", "-", "1234.56", "1,234", "9.999.999,99"]
    expected = [Decimal("1234.56"), Decimal("-0.50"), Decimal("12.30"), None, None, None, None, None,
                Decimal("123456.00"), None, Decimal("9999999.99")]
    assert column_values(spark, values, parse_br_amount) == expected


def test_leading_int(spark):
    values = ["123456", " 123456.0 ", "\t42", "Reg. ANS 1", "", None, "99999999999", "12a"]
    assert column_values(spark, values, leading_int) == [123456, 123456, 42, None, None, None, None, 12]


def test_cnpj_rule(spark):
    valid = ["11222333000181", "11.222.333/0001-81", "01234500000150", "01234501000103"]
    invalid = ["11222333000171", "11222333000182", "00000000000000", "1122233300018", "112223330001810",
               "N/D", "", None]
    assert column_values(spark, valid + invalid, cnpj_valid) == [True] * 4 + [False] * 8
    reasons = column_values(spark, ["00000000000000", "123", None, "11222333000182"], cnpj_check_failure)
    assert reasons == ["repeated digit", "length", "missing", "check digit"]


def test_clean_state(spark):
    values = ["SP", "SPX", "N/D", "nan", "None", "Norte", None, "sp", " SP", "na"]
    assert column_values(spark, values, clean_state) == ["SP", "SP", None, None, None, None, None, "sp", " S", None]


def test_format_br(spark):
    values = [-1234567.5, 1234.5678, 0.0625, 0.0, 1000.0]
    expected = ["-1.234.567,50", "1.234,568", "0,063", "0,00", "1.000,00"]
    assert column_values(spark, values, format_br, "double") == expected


def test_like_contains_folds_and_keeps_wildcards(spark):
    names = ["ALFA SAÚDE", "Beta_Vida", "Gama 100% Coop", "back\\slash", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")

    def hits(term):
        return [r[0] for r in df.where(like_contains(F.col("name"), F.lit(term))).collect()]

    assert hits("saude") == ["ALFA SAÚDE"]
    assert hits("SAÚDE") == ["ALFA SAÚDE"]
    assert hits("a_v") == ["Beta_Vida"]
    assert hits("100%") == ["Gama 100% Coop"]
    assert hits("k\\s") == ["back\\slash"]
    assert len(hits("")) == 4


def test_operator_id_from_name(spark):
    from ledgerlens.functions import operator_id_from_name

    values = ["Reg. ANS 123456", "Reg. ANS 123456.0", "Reg. ANS nan", "reg. ans 1", "Desconhecida", None]
    assert column_values(spark, values, operator_id_from_name) == [123456, 123456, None, None, None, None]


def test_period_caption_and_json_record(spark):
    from ledgerlens.functions import json_record, period_caption

    df = spark.createDataFrame([("4T2024.zip", 2024, None)], "label string, year int, state string")
    row = df.select(period_caption(F.col("label"), F.col("year")), json_record("label", "state")).first()
    assert row[0] == "4T2024.zip/2024"
    assert row[1] == '{"label":"4T2024.zip","state":null}'
