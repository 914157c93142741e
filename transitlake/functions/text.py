"""Text comparison as riders and the dashboard expect it.

User lookups (a line number typed in a search box, a stop name, a number
prefix) ignore case and accents: ``praca um`` finds ``Praça Um``.  Stored
spaces still count.  Ids, grouping and ``DISTINCT`` stay exact so every result
has one deterministic spelling.  The rule lives here so it can be changed in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-insensitive ICU collation.
FOLDED_COLLATION = "UNICODE_CI_AI"


def folded(col: Column | str) -> Column:
    """The column under the case- and accent-insensitive collation."""
    return F.collate(F.col(col) if isinstance(col, str) else col, FOLDED_COLLATION)


def clean_param(text: str | None) -> str | None:
    """A user-supplied value trimmed of surrounding white space."""
    return None if text is None else str(text).strip()


def equals_folded(col: Column | str, text: str | None) -> Column:
    """``col`` equals the trimmed ``text`` ignoring case and accents.

    An empty or missing value is refused: it matches nothing.
    """
    value = clean_param(text)
    if not value:
        return F.lit(False)
    return folded(col) == F.lit(value)


def startswith_folded(col: Column | str, prefix: str) -> Column:
    """``col`` starts with ``prefix`` ignoring case and accents (neither is trimmed)."""
    if prefix is None or prefix == "":
        raise ValueError("a prefix must be non-empty")
    return F.coalesce(F.startswith(folded(col), F.lit(prefix)), F.lit(False))


def strip_blank(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
