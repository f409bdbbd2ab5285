"""Semicolon-separated text with a header, UTF-8 with a byte-order mark.

Spark's CSV writer has no byte-order-mark option; putting U+FEFF in front
of the first header name makes every written part start with the mark.
On reading, an explicit schema names the columns, so the mark never
enters a column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BOM = "﻿"

_COMMON = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_delimited(df: DataFrame, path: str, headers: tuple[str, ...] | None = None) -> None:
    """Write `df` as ';' text with a header, replacing earlier output at `path`.

    Fields holding the separator, quotes or line breaks are quoted with
    doubled inner quotes; empty strings are written as "" so that they stay
    distinct from nulls. A sorted `df` is written in parallel as parts whose
    names follow its order; a small one ends up in a single part.
    """
    names = list(headers or df.columns)
    names[0] = BOM + names[0]
    (
        df.toDF(*names).write.mode("overwrite")
        .options(**_COMMON)
        .option("header", "true")
        .option("quoteAll", "false")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ';' text written by `write_delimited` (or a source file) with a declared schema.

    A field without any text is null and a quoted empty one is empty text.
    The null marker is a character no file holds, so the two stay apart.
    """
    return (
        spark.read.options(**_COMMON)
        .option("header", "true")
        .option("multiLine", "true")
        .option("emptyValue", "")
        .option("nullValue", "\u0000")
        .schema(schema)
        .csv(path)
    )


def delimited_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of ';' text written by `write_delimited`, without the byte-order mark."""
    first = spark.read.options(**_COMMON).option("header", "true").option("multiLine", "true").csv(path).columns
    return [name.lstrip(BOM) for name in first]
