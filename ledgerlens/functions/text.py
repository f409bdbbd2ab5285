"""Text helpers: white-space trimming, accent folding and LIKE-style search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese accented lower-case letters and the plain letter each folds to,
# position by position.
ACCENTED = "áàâãéêíóôõúüç"
PLAIN = "aaaaeeiooouuc"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included.

    Spark's `trim` removes only spaces, which leaves the tabs found in keys.
    """
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalize_name(col: Column) -> Column:
    """A header name compared the way the loaders compare it: trimmed, upper case."""
    return F.upper(strip_ws(col))


def fold_accents(col: Column) -> Column:
    """Lower-case and strip Portuguese accents, so 'SAÚDE' and 'saude' compare equal."""
    return F.translate(F.lower(col), ACCENTED, PLAIN)


def like_contains(text: Column, term: Column) -> Column:
    """True when `text` contains `term`, both folded; '%' and '_' in `term` are wildcards.

    A backslash in the term is a literal character: it is doubled so that
    the LIKE escape character never escapes anything else. An empty term
    matches every non-null text.
    """
    pattern = F.concat(F.lit("%"), F.replace(fold_accents(term), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    return F.like(fold_accents(text), pattern, F.lit("\\"))
