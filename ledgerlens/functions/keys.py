"""Operator numbers, placeholder names and state codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

# Values the loader treats as "no state" before and after cutting to two characters.
STATE_PLACEHOLDERS = ("N/D", "nan", "None")
STATE_CUT_PLACEHOLDERS = ("No", "na")


def leading_int(col: Column) -> Column:
    """The leading run of digits of the trimmed text as int: '123456.0' gives 123456.

    Null when the text is null, empty, starts with no digit or overflows an int.
    """
    return F.regexp_extract(strip_ws(col), r"^([0-9]+)", 1).try_cast("int")


def strict_int(col: Column) -> Column:
    """The trimmed text cast to int, or null when it is not an integer."""
    return F.when(strip_ws(col).rlike(r"^[+-]?[0-9]+$"), strip_ws(col).try_cast("int"))


def placeholder_name(operator_id: Column) -> Column:
    """'Reg. ANS <number>', or 'Desconhecida' when the number is unknown."""
    return F.coalesce(F.concat(F.lit("Reg. ANS "), operator_id.cast("string")), F.lit("Desconhecida"))


def clean_state(col: Column) -> Column:
    """Store a state the way the loader does: placeholders to null, two characters at most.

    Case-sensitive and without trimming.
    """
    cut = F.when(~col.isin(*STATE_PLACEHOLDERS), F.substring(col, 1, 2))
    return F.when(~cut.isin(*STATE_CUT_PLACEHOLDERS), cut)


def operator_id_from_name(col: Column) -> Column:
    """The number in a 'Reg. ANS <digits>' placeholder name, as int; null when there is none.

    Case-sensitive, as the placeholder is written; 'Reg. ANS 123.0' gives 123.
    """
    return F.nullif(F.regexp_extract(col, r"Reg\. ANS ([0-9]+)", 1), F.lit("")).try_cast("int")
