"""Brazilian company tax id (CNPJ) cleaning and check-digit validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Official CNPJ check-digit weights: the 13th digit checks the first 12,
# the 14th digit checks the first 13.
WEIGHTS_DIGIT_13 = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
WEIGHTS_DIGIT_14 = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def cnpj_digits(col: Column) -> Column:
    """Keep only 0-9; null stays null. Letters are dropped, not rejected."""
    return F.regexp_replace(col, "[^0-9]", "")


def _digit(digits: Column, position: int) -> Column:
    # ascii() never fails, even past the end of a short string.
    return F.ascii(F.substring(digits, position, 1)) - F.lit(48)


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    total = sum((_digit(digits, i + 1) * w for i, w in enumerate(weights)), F.lit(0))
    remainder = total % 11
    return F.when(remainder < 2, F.lit(0)).otherwise(F.lit(11) - remainder)


def cnpj_check_failure(col: Column) -> Column:
    """Why a tax id fails, or null when it is valid.

    'missing' for null or no digits, 'length' for a digit count other than
    14, 'repeated digit' for 14 equal digits, 'check digit' otherwise.
    Unrolled arithmetic keeps the whole test inside generated code.
    """
    d = cnpj_digits(col)
    return (
        F.when(d.isNull() | (F.length(d) == 0), F.lit("missing"))
        .when(F.length(d) != 14, F.lit("length"))
        .when(d == F.repeat(F.substring(d, 1, 1), 14), F.lit("repeated digit"))
        .when(
            (_digit(d, 13) != _check_digit(d, WEIGHTS_DIGIT_13))
            | (_digit(d, 14) != _check_digit(d, WEIGHTS_DIGIT_14)),
            F.lit("check digit"),
        )
    )


def cnpj_valid(col: Column) -> Column:
    """True only for a 14-digit id with both check digits right; never null."""
    return cnpj_check_failure(col).isNull()
