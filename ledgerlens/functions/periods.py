"""Quarter periods from archive locations such as '2024/4T2024.zip'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def archive_period(archive_path: Column) -> dict[str, Column]:
    """Year from the folder, quarter from the digit before 'T', label from the file name."""
    folder = F.substring_index(archive_path, "/", 1)
    file_name = F.substring_index(archive_path, "/", -1)
    return {
        "year": folder.try_cast("int"),
        "quarter": F.regexp_extract(file_name, r"([0-9])T", 1).try_cast("int"),
        "period_label": file_name,
    }


def period_key(year: Column, quarter: Column) -> Column:
    """An int that orders periods: year * 10 + quarter."""
    return year * 10 + quarter


def quarter_index(year: Column, quarter: Column) -> Column:
    """Consecutive quarters give consecutive ints: year * 4 + quarter."""
    return year * 4 + quarter


def next_quarter_start(year: Column, quarter: Column) -> Column:
    """The first day after a quarter."""
    return F.make_date(year + F.floor(quarter / 4).cast("int"), quarter % 4 * 3 + 1, F.lit(1))


def period_caption(period_label: Column, year: Column) -> Column:
    """A period as people read it: '<label>/<year>'."""
    return F.concat_ws("/", period_label, year.cast("string"))
