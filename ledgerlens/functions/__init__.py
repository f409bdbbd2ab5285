"""Column expressions for the ledger domain; all run inside Spark's code generation."""

from ledgerlens.functions.amounts import format_br, parse_br_amount
from ledgerlens.functions.cnpj import cnpj_check_failure, cnpj_digits, cnpj_valid
from ledgerlens.functions.keys import clean_state, leading_int, operator_id_from_name, placeholder_name, strict_int
from ledgerlens.functions.periods import archive_period, period_caption, period_key
from ledgerlens.functions.records import json_record
from ledgerlens.functions.text import fold_accents, like_contains, normalize_name, strip_ws

__all__ = [
    "archive_period",
    "clean_state",
    "cnpj_check_failure",
    "cnpj_digits",
    "cnpj_valid",
    "fold_accents",
    "format_br",
    "json_record",
    "leading_int",
    "like_contains",
    "normalize_name",
    "operator_id_from_name",
    "parse_br_amount",
    "period_caption",
    "period_key",
    "placeholder_name",
    "strict_int",
    "strip_ws",
]
