"""Small plan helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*one_row_frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row.

    Each frame is a global aggregate (exactly one row) with its own column
    names. Stacking them and taking the first non-null value per column
    gives one row without joining on nothing.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), one_row_frames)
    columns = [c for f in one_row_frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
