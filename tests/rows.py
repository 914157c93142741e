"""Helpers to compare result rows as multisets."""

from decimal import Decimal


def normalise(value):
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return round(value, 6)
    return value


def row_key(row):
    return tuple((v is None, "" if v is None else str(type(v).__name__), v if v is not None else 0)
                 for v in row)


def as_multiset(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=row_key)
