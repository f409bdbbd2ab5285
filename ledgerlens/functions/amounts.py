"""Brazilian money text to exact decimals and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import strip_ws

MONEY = "decimal(18,2)"

# A plain decimal with at most two fractional digits, once the Brazilian
# thousands dots are removed and the decimal comma is turned into a point.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})$"


def parse_br_amount(col: Column) -> Column:
    """Parse '1.234,56' into 1234.56 as decimal(18,2).

    Empty, 'N/D', '-', more than two decimals or anything else unreadable
    gives null; nothing raises. The text is always read as Brazilian, so
    '1234.56' becomes 123456.00.
    """
    plain = F.replace(F.replace(strip_ws(col), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(plain.rlike(_PLAIN_DECIMAL), plain.try_cast(MONEY))


def format_br(col: Column) -> Column:
    """Format a number for people: '-1.234.567,50'.

    Two decimals always; a third only when the value rounded half-up to three
    places has a nonzero third decimal.
    """
    rounded = F.round(col.cast("decimal(38,6)"), 3)
    text = F.call_function("format_number", rounded, F.lit("#,##0.00#"))
    return F.translate(text, ",.", ".,")
