"""Byte decoding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each maximal invalid subpart with U+FFFD.

    Null stays null and empty bytes give ''. Casting binary to string keeps the raw bytes;
    ``make_valid_utf8`` then repairs them without raising, unlike ``decode``.
    """
    col = F.col(data) if isinstance(data, str) else data
    return F.make_valid_utf8(col.cast("string"))


def be_int64(data: Column | str) -> Column:
    """Signed 64-bit integer from exactly eight big-endian bytes; null for any other length.

    ``conv`` with a negative target base reads the 16 hex digits as a two's-complement
    value, which is exact at both ends of the range.
    """
    col = F.col(data) if isinstance(data, str) else data
    return F.when(F.octet_length(col) == 8, F.conv(F.hex(col), 16, -10).cast("bigint"))
