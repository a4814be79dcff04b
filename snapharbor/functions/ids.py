"""Identifier and integer parsing.

Photo ids arrive as text in some sources and as numbers in others. One rule is used
everywhere: an id counts only when it is ASCII digits that fit a signed 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z, not $: in Java regular expressions $ also matches before a final line break.
_DIGITS = r"^[0-9]+\z"
_WS_EDGES = r"^\s+|\s+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), _WS_EDGES, "")


def bigint_or_null(c) -> Column:
    """Text as bigint when it is ASCII digits fitting a bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("bigint"))


def int_or_null(c) -> Column:
    """Text as int when it is ASCII digits fitting an int, else null."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast("int"))
