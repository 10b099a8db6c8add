"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """first, a space and last; NULL when either part is NULL, nothing trimmed."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def plain_format(*parts: Column | str) -> Column:
    """Concatenate parts, writing a NULL part as nothing (never 'null')."""
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return F.concat(*[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
