"""Rows as JSON records, for exports and for answers handed to other systems."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_record(*columns: str) -> Column:
    """One JSON object per row with every named column as a key; nulls are written as null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
