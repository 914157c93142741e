"""Fare prices.

Exported prices are text and sometimes dirty (``15,00``, ``R$ 4.70``, ``abc``,
padding).  A price is accepted when, after trimming white space, it is a plain
decimal: optional sign, digits, optional point and up to two digits, with at
most eight integer digits so that it fits ``DECIMAL(10,2)``.  Anything else
is null.  Labels follow the Brazilian real as the dashboard shows it:
``R$ 4,70`` — comma decimals, no digit grouping.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.text import strip_blank

PRICE_TYPE = "decimal(10,2)"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]{0,2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_price(col: Column | str) -> Column:
    """True when trimmed text is a plain decimal that fits ``DECIMAL(10,2)``."""
    t = strip_blank(_col(col))
    return t.rlike(PLAIN_DECIMAL) & t.try_cast(PRICE_TYPE).isNotNull()


def parse_price(col: Column | str) -> Column:
    """The price as ``DECIMAL(10,2)``, null when it is not a plain decimal."""
    t = strip_blank(_col(col))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(PRICE_TYPE)).cast(PRICE_TYPE)


def brl_label(col: Column | str) -> Column:
    """``R$ `` and the amount rounded half up to two decimals with a decimal comma."""
    amount = F.round(_col(col).cast("decimal(38,6)"), 2).cast("decimal(38,2)")
    return F.when(amount.isNotNull(),
                  F.concat(F.lit("R$ "), F.translate(amount.cast("string"), ".", ",")))
