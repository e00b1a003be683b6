"""Delimited-text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(value: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep`` the way ``String.split`` on the JVM does.

    Leading and inner empty fields are kept and trailing empty fields are dropped; an empty
    line gives one empty field and a line made only of separators gives none. Nothing is
    trimmed, unquoted or case-folded. Spark's own ``split`` keeps trailing empties, so the
    trailing run of separators is trimmed first, which takes one pass from the end.
    """
    if len(sep) != 1:
        raise ValueError(f"the separator must be one character, not {sep!r}")
    col = F.col(value) if isinstance(value, str) else value
    quoted = re.escape(sep)
    stripped = F.rtrim(col, F.lit(sep))
    return (
        F.when(col == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, quoted, -1))
    )


def has_glob(pattern: str) -> bool:
    """True when ``pattern`` holds a ``*`` or ``?`` wildcard."""
    return "*" in pattern or "?" in pattern


def glob_regex(pattern: str) -> str:
    """Anchored Java regular expression for a glob where ``*`` is any run of characters and
    ``?`` exactly one code point; every other character matches itself."""
    parts = []
    for ch in pattern:
        if ch == "*":
            parts.append(".*")
        elif ch == "?":
            parts.append(".")
        else:
            parts.append(re.escape(ch) if ch.isascii() else ch)
    return "(?s)\\A" + "".join(parts) + "\\z"
