"""Headed comma-separated text as exported by feed tools.

Exports carry quirks: a byte-order mark, CRLF line ends, columns in any order,
extra columns, and fields quoted where they hold a comma or a quote, with the
quote doubled inside.  Everything is read as text and selected by header name
(a schema handed to the CSV reader would bind by position).  Nothing is
trimmed or inferred, so ``006`` and ``NA`` stay text; an empty field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"
# The parser reports an unquoted empty field with this marker, which no real
# text contains; the reader then turns exactly that marker into null, while a
# quoted empty field ("") stays the empty string.
NULL_MARK = "\u0000null\u0000"


def csv_options(multiline: bool = False) -> dict[str, str]:
    return {
        "header": "true",
        "inferSchema": "false",
        "quote": '"',
        "escape": '"',
        "mode": "FAILFAST",
        "encoding": "UTF-8",
        "multiLine": "true" if multiline else "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "enforceSchema": "false",
        "nullValue": NULL_MARK,
        "emptyValue": "",
    }


def write_options() -> dict[str, str]:
    """Options for text that :func:`read_csv_table` reads back exactly: null as an
    empty field, empty text as a quoted one, nothing trimmed."""
    return {"header": "true", "quote": '"', "escape": '"', "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_table(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Every column of a headed text table as strings, header names cleaned of a BOM."""
    df = spark.read.options(**csv_options(multiline)).csv(path)
    renamed = {c: c.lstrip(BOM).strip() for c in df.columns if c != c.lstrip(BOM).strip()}
    return df.withColumnsRenamed(renamed) if renamed else df


def read_feed_csv(spark: SparkSession, path: str, columns: list[str],
                  multiline: bool = False) -> DataFrame:
    """Rows of an exported text table, selecting ``columns`` by header name."""
    df = read_csv_table(spark, path, multiline=multiline)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return df.select(*[F.col(c) for c in columns])
