"""Display labels used by the dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.text import folded


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Display names of line types, matched ignoring case and accents.
LINE_TYPE_LABELS = [
    ("regular", "Regular"),
    ("brt", "BRT"),
    ("700", "Especial"),
    ("frescao", "Frescão"),
]


def line_type_label(col: Column | str) -> Column:
    """Display name of a line type; an unknown type is shown as stored."""
    c = _col(col)
    label = None
    for code, name in LINE_TYPE_LABELS:
        cond = folded(c) == F.lit(code)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label.otherwise(c)


def percent_text(pct: Column | str) -> Column:
    """A share with one decimal, a point separator and a percent sign: ``66.7%``."""
    p = _col(pct)
    return F.when(p.isNotNull(), F.concat(
        p.cast("decimal(38,1)").cast("string"), F.lit("%")))


def grouped_count(n: Column | str) -> Column:
    """A count with a dot between groups of three digits: ``1.234.567``."""
    return F.translate(F.format_number(_col(n), 0), ",", ".")


def count_share_label(n: Column | str, pct: Column | str, grouped: bool = False) -> Column:
    """The chart label: the count, a line break, then the share in parentheses."""
    count = grouped_count(n) if grouped else _col(n).cast("string")
    return F.concat(count, F.lit("\n("), percent_text(pct), F.lit(")"))
